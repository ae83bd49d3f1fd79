-- uses: panel_base
p AS (SELECT DISTINCT run_id, fold, t, date, prediction FROM predictions WHERE stage = 'holdout' AND role = 'test'),
traded AS (
    SELECT p.run_id, p.t, p.date, p.prediction, (i.close - i.open) / nullif(i.open, 0) AS gain
    FROM p JOIN idx i ON i.date = (SELECT min(date) FROM idx WHERE idx.date > p.date)
),
good AS (SELECT *, CASE WHEN prediction = 1 THEN gain ELSE 0 END AS earned FROM traded WHERE gain IS NOT NULL),
grown AS (SELECT *, exp(sum(ln(1 + earned)) OVER (PARTITION BY run_id ORDER BY t, date)) AS value FROM good),
fallen AS (SELECT *, value / greatest(1, max(value) OVER (PARTITION BY run_id ORDER BY t, date)) - 1 AS fall FROM grown)
SELECT r.run_id, count(f.gain) AS days, count(*) FILTER (WHERE f.prediction = 1) AS days_in,
       coalesce(product(1 + f.earned), 1) - 1 AS total_return, coalesce(product(1 + f.gain), 1) - 1 AS hold_return,
       coalesce(min(f.fall), 0) AS max_drawdown
FROM (SELECT DISTINCT run_id FROM p) r LEFT JOIN fallen f USING (run_id) GROUP BY r.run_id
