WITH r AS (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_id) = 1),
m AS (
    SELECT *, CASE WHEN (test_true_down + test_true_up + test_negative_down + test_negative_up) = 0 THEN 0.0 ELSE round_even((test_true_down + test_true_up)::DOUBLE / (test_true_down + test_true_up + test_negative_down + test_negative_up) * 1000, 0) / 1000 END AS acc,
           CASE WHEN (test_true_up + test_negative_down) = 0 THEN 0.0 ELSE round_even((test_true_up)::DOUBLE / (test_true_up + test_negative_down) * 1000, 0) / 1000 END AS up,
           CASE WHEN (test_true_down + test_negative_up) = 0 THEN 0.0 ELSE round_even((test_true_down)::DOUBLE / (test_true_down + test_negative_up) * 1000, 0) / 1000 END AS down
    FROM r
),
u AS (
    SELECT *, round_even(((acc + up + down - 1.5)
        - (nullif(validation_std_accuracy, 'NaN') / nullif(nullif(validation_avg_accuracy, 'NaN'), 0)
           + 3 * nullif(mwfv_test_std_accuracy, 'NaN') / nullif(nullif(mwfv_test_avg_accuracy, 'NaN'), 0))
          / nullif(nullif(w, 'NaN'), 0)) * 1000, 0) / 1000 AS utility
    FROM m
)
, latest AS (
    SELECT * FROM u WHERE config_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, config_id ORDER BY time_ran DESC, run_id) = 1
)
SELECT model_name, config_id, utility FROM latest WHERE utility IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY utility DESC, config_id) = 1
