-- uses: panel_base
SELECT date, target, CASE WHEN target >= 0 THEN 1 WHEN target < 0 THEN 0 END AS label FROM target
