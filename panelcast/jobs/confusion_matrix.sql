WITH p AS (SELECT DISTINCT run_id, stage, fold, role, t, date, label, prediction FROM predictions)
SELECT run_id, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS true_down,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS true_up,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS negative_down,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS negative_up
FROM p WHERE stage = 'holdout' AND role = 'test' GROUP BY run_id
