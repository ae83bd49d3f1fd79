WITH p AS (SELECT DISTINCT run_id, stage, fold, role, t, date, label, prediction FROM predictions)
, c AS (SELECT run_id, stage, fold, label, count(*) AS count FROM p WHERE role = 'train' GROUP BY ALL)
SELECT run_id, stage, fold, label, sum(count) OVER (PARTITION BY run_id, stage, fold) AS n, count,
       sum(count) OVER (PARTITION BY run_id, stage, fold) / (2.0 * count) AS weight
FROM c
