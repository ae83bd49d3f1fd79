-- Shared definitions: current bars, trading calendar, clean stock panel,
-- index bars and next-day target. Included at the top of the query files
-- that say so, written for DuckDB over the tables registered by name.
bars AS (
    SELECT ticker, asset_type, date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           published_at
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY published_at DESC) AS rn
          FROM daily_bars WHERE asset_type IN ('Stocks', 'Index'))
    WHERE rn = 1
),
cal AS (
    SELECT date, row_number() OVER (ORDER BY date) - 1 AS t
    FROM (SELECT DISTINCT date FROM bars
          WHERE asset_type = 'Stocks' AND coalesce(open, high, low, close, volume) IS NOT NULL)
),
ncal AS (SELECT count(*) AS n FROM cal),
stock_tickers AS (SELECT DISTINCT ticker FROM bars WHERE asset_type = 'Stocks'),
metrics AS (SELECT * FROM (VALUES ('Open'), ('High'), ('Low'), ('Close'), ('Volume')) m(metric)),
grid_vals AS (
    SELECT s.ticker, c.date, c.t, m.metric,
           CASE m.metric WHEN 'Open' THEN b.open WHEN 'High' THEN b.high WHEN 'Low' THEN b.low
                         WHEN 'Close' THEN b.close ELSE b.volume END AS value
    FROM stock_tickers s CROSS JOIN cal c CROSS JOIN metrics m
    LEFT JOIN bars b ON b.ticker = s.ticker AND b.date = c.date AND b.asset_type = 'Stocks'
),
gap_stats AS (
    SELECT ticker, metric, count(*) FILTER (WHERE value IS NULL) AS missing,
           min(t) FILTER (WHERE value IS NULL) AS first_missing_t
    FROM grid_vals GROUP BY ticker, metric
),
clean AS (
    SELECT v.ticker, v.date, v.t, v.metric,
           coalesce(v.value, lag(v.value) OVER (PARTITION BY v.ticker, v.metric ORDER BY v.t)) AS value
    FROM grid_vals v JOIN gap_stats g USING (ticker, metric)
    WHERE g.missing = 0 OR (g.missing = 1 AND g.first_missing_t > 0)
),
idx AS (
    SELECT b.date, c.t, b.open, b.high, b.low, b.close, b.volume
    FROM bars b JOIN cal c USING (date) WHERE b.ticker = '^CMPX'
),
target AS (
    SELECT date, lead((close - open) / nullif(open, 0)) OVER (ORDER BY date) AS target FROM idx
),
stock_ret AS (
    SELECT ticker, date, t,
           value / nullif(lag(value) OVER (PARTITION BY ticker ORDER BY t), 0) - 1 AS ret,
           lag(value) OVER (PARTITION BY ticker ORDER BY t) IS NOT NULL AS has_prev
    FROM clean WHERE metric = 'Close'
)
,
series AS (
    SELECT 'Stocks' AS asset_type, ticker, metric, date, t, value FROM clean
    UNION ALL
    SELECT 'Index', '^CMPX', m.metric, c.date, c.t,
           CASE m.metric WHEN 'Open' THEN i.open WHEN 'High' THEN i.high WHEN 'Low' THEN i.low
                         WHEN 'Close' THEN i.close ELSE i.volume END
    FROM cal c CROSS JOIN metrics m LEFT JOIN idx i USING (date)
)
