WITH p AS (SELECT DISTINCT run_id, stage, fold, role, t, date, label, prediction FROM predictions)
, c AS (
    SELECT run_id, count(*) FILTER (WHERE role = 'test') AS n,
           count(*) FILTER (WHERE role = 'test' AND label = prediction) AS hit,
           count(*) FILTER (WHERE role = 'test' AND prediction = 1) AS p1,
           count(*) FILTER (WHERE role = 'test' AND label = 1) AS l1,
           count(*) FILTER (WHERE role = 'test' AND label = 0) AS l0,
           count(*) FILTER (WHERE role = 'test' AND prediction = 0) AS p0,
           count(*) FILTER (WHERE role = 'test' AND label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE role = 'test' AND label = 0 AND prediction = 0) AS tn,
           count(DISTINCT t) FILTER (WHERE role = 'train') AS train_rows,
           count(DISTINCT t) FILTER (WHERE role = 'test') AS test_rows
    FROM p WHERE stage = 'holdout' GROUP BY run_id
)
SELECT run_id, CASE WHEN (n) = 0 THEN 0.0 ELSE round_even((hit)::DOUBLE / (n) * 1000, 0) / 1000 END AS accuracy, CASE WHEN (n) = 0 THEN 0.0 ELSE round_even((p1)::DOUBLE / (n) * 1000, 0) / 1000 END AS pred_up_rate, CASE WHEN (n) = 0 THEN 0.0 ELSE round_even((l1)::DOUBLE / (n) * 1000, 0) / 1000 END AS up_rate, CASE WHEN (n) = 0 THEN 0.0 ELSE round_even((l0)::DOUBLE / (n) * 1000, 0) / 1000 END AS down_rate, CASE WHEN (p1) = 0 THEN 0.0 ELSE round_even((tp)::DOUBLE / (p1) * 1000, 0) / 1000 END AS up_precision, CASE WHEN (l1) = 0 THEN 0.0 ELSE round_even((tp)::DOUBLE / (l1) * 1000, 0) / 1000 END AS up_recall, CASE WHEN (p0) = 0 THEN 0.0 ELSE round_even((tn)::DOUBLE / (p0) * 1000, 0) / 1000 END AS down_precision, CASE WHEN (l0) = 0 THEN 0.0 ELSE round_even((tn)::DOUBLE / (l0) * 1000, 0) / 1000 END AS down_recall, train_rows, test_rows
FROM c WHERE n > 0
