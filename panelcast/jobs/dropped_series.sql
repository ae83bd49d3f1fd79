-- uses: panel_base
SELECT ticker, metric, missing, CASE WHEN missing >= 2 THEN 'gaps' ELSE 'first_date' END AS reason
FROM gap_stats WHERE missing >= 2 OR (missing = 1 AND first_missing_t = 0)
