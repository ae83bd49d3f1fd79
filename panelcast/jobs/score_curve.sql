WITH r AS (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_id) = 1),
latest AS (
    SELECT * FROM r WHERE config_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, config_id ORDER BY time_ran DESC, run_id) = 1
),
g AS (SELECT config_id, CAST(lookback_period AS VARCHAR) AS setting, lookback_period AS o FROM search_grid
      WHERE stage = 'lookback_period')
SELECT l.model_name, l.config_id, g.setting,
       CAST(row_number() OVER (PARTITION BY l.model_name ORDER BY g.o, l.config_id) AS INTEGER) AS rank,
       l.train_avg_accuracy, l.validation_avg_accuracy, l.mwfv_test_avg_accuracy
FROM latest l JOIN g USING (config_id)
