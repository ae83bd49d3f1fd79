WITH g AS (SELECT config_id, list_distinct(lag_period) AS lags, lookback_period AS lb FROM search_grid),
n AS (
    SELECT config_id, unnest(list_concat(
        flatten(list_transform(lags, lambda k: ['Close PC Lag ' || k, 'Open PC Lag ' || k])),
        CASE WHEN lb > 0 THEN ['Close VOL ' || lb, 'Open VOL ' || lb, 'Close Z-Score ' || lb, 'Open Z-Score ' || lb,
                              'Channel Position Close ' || lb, 'Channel Position Open ' || lb]
             ELSE []::VARCHAR[] END,
        ['Volume', 'Close PC', 'High PC', 'Low PC', 'Open Forward Lag', 'Open PC Forward Lag', 'Day of Week'])) AS name
    FROM g
),
d AS (SELECT DISTINCT config_id, name FROM n)
SELECT config_id, name, CAST(row_number() OVER (PARTITION BY config_id ORDER BY name COLLATE "C") - 1 AS INTEGER) AS pos
FROM d
