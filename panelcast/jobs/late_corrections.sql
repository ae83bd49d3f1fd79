WITH s AS (
    SELECT DISTINCT ticker, date, published_at, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
    FROM daily_bars WHERE asset_type = 'Stocks'
),
g AS (
    SELECT ticker, date, count(DISTINCT published_at) AS versions,
           arg_min_null(close, published_at) AS first_close, arg_max_null(close, published_at) AS final_close,
           epoch_us(max(published_at)) - epoch_us(min(published_at)) AS us
    FROM s GROUP BY ticker, date
)
SELECT ticker, date, versions, first_close, final_close, us / 3.6e9 AS delay_hours,
       final_close / nullif(first_close, 0) - 1 AS close_change
FROM g WHERE versions >= 2
