WITH d AS (
    SELECT DISTINCT ticker, asset_type, date, open, high, low, close, volume, published_at,
           (epoch_us(published_at) - CAST(date - DATE '1970-01-01' AS BIGINT) * 86400000000) / 3.6e9 AS delay_hours
    FROM daily_bars
)
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS late_rows, max(delay_hours) AS max_delay_hours
FROM d WHERE delay_hours > 24 GROUP BY ALL
