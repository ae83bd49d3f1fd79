WITH p AS (SELECT DISTINCT run_id, stage, fold, role, t, date, label, prediction FROM predictions)
, f AS (
    SELECT run_id, fold,
           coalesce(avg((label = prediction)::DOUBLE) FILTER (WHERE role = 'train'), 0) AS acc_tr,
           coalesce(avg((label = prediction)::DOUBLE) FILTER (WHERE role = 'validation'), 0) AS acc_va,
           coalesce(count(*) FILTER (WHERE role = 'validation' AND label = 1 AND prediction = 1)::DOUBLE
                    / nullif(count(*) FILTER (WHERE role = 'validation' AND prediction = 1), 0), 0) AS prec,
           coalesce(count(*) FILTER (WHERE role = 'validation' AND label = 1 AND prediction = 1)::DOUBLE
                    / nullif(count(*) FILTER (WHERE role = 'validation' AND label = 1), 0), 0) AS rec
    FROM p WHERE stage = 'cv' GROUP BY run_id, fold
)
SELECT run_id, count(*) AS folds,
       round_even(avg(acc_tr) * 1000, 0) / 1000 AS train_avg_accuracy,
       round_even(stddev_pop(acc_tr) * 1000, 0) / 1000 AS train_std_accuracy,
       round_even(avg(acc_va) * 1000, 0) / 1000 AS validation_avg_accuracy,
       round_even(stddev_pop(acc_va) * 1000, 0) / 1000 AS validation_std_accuracy,
       round_even(avg(prec) * 1000, 0) / 1000 AS validation_avg_precision,
       round_even(avg(rec) * 1000, 0) / 1000 AS validation_avg_recall
FROM f GROUP BY run_id
