WITH p AS (SELECT DISTINCT run_id, stage, fold, role, t, date, label, prediction FROM predictions)
SELECT run_id, stage, fold, role, count(*) AS rows, avg((prediction = label)::DOUBLE) AS accuracy,
       avg((prediction > 0)::DOUBLE) AS up_share
FROM p GROUP BY ALL
