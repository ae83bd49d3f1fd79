WITH p AS (SELECT DISTINCT run_id, stage, fold, role, t, date, label, prediction FROM predictions)
, nt AS (SELECT run_id, count(DISTINCT t) AS n_train FROM p WHERE stage = 'holdout' AND role = 'train' GROUP BY run_id),
w AS (SELECT run_id, fold, avg((prediction = label)::DOUBLE) AS acc FROM p WHERE stage = 'backtest' GROUP BY ALL),
s AS (SELECT w.*, CASE WHEN fold <= coalesce(n_train, 0) THEN 'train' ELSE 'test' END AS segment
      FROM w LEFT JOIN nt USING (run_id))
SELECT run_id, segment, count(*) AS windows, round_even(avg(acc) * 1000, 0) / 1000 AS avg_accuracy,
       round_even(stddev_pop(acc) * 1000, 0) / 1000 AS std_accuracy
FROM s GROUP BY ALL
