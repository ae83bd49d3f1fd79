-- uses: panel_base recursive
ser AS (SELECT ticker, metric, date, t, value FROM series WHERE metric IN ('Close', 'Open')),
full_series AS (SELECT ticker, metric FROM ser GROUP BY ticker, metric HAVING count(value) = count(*)),
ema(ticker, metric, t, e) AS (
    SELECT s.ticker, s.metric, s.t, s.value FROM ser s JOIN full_series f USING (ticker, metric) WHERE s.t = 0
    UNION ALL
    SELECT s.ticker, s.metric, s.t, (2.0 / 19.0) * s.value + (1 - (2.0 / 19.0)) * ema.e
    FROM ema JOIN ser s ON s.ticker = ema.ticker AND s.metric = ema.metric AND s.t = ema.t + 1
),
r AS (
    SELECT asset_type, ticker, metric, date, t, value,
           stddev_samp(value) OVER w AS sd, count(value) OVER w AS k
    FROM series WHERE metric IN ('Close', 'Open')
    WINDOW w AS (PARTITION BY ticker, metric ORDER BY t ROWS BETWEEN 17 PRECEDING AND CURRENT ROW)
),
sectors AS (SELECT ticker, sector FROM sector_lookup WHERE sector <> 'N/A'),
close_wide AS (
    SELECT s.ticker, s.date, s.t, s.value AS close,
           max(h.value) OVER w AS hi, min(l.value) OVER w AS lo, count(h.value) OVER w AS k
    FROM series s JOIN series h ON h.ticker = s.ticker AND h.t = s.t AND h.metric = 'High'
    JOIN series l ON l.ticker = s.ticker AND l.t = s.t AND l.metric = 'Low'
    WHERE s.metric = 'Close' AND s.asset_type = 'Stocks'
    WINDOW w AS (PARTITION BY s.ticker ORDER BY s.t ROWS BETWEEN 17 PRECEDING AND CURRENT ROW)
),
feats AS (
    SELECT ticker, date, 'Close PC' AS metric, ret AS value FROM stock_ret WHERE has_prev
    UNION ALL
    SELECT r.ticker, r.date, 'Close VOL 18', r.sd / nullif(ema.e, 0) FROM r JOIN ema USING (ticker, metric, t)
    WHERE r.metric = 'Close' AND r.k = 18 AND r.asset_type = 'Stocks'
    UNION ALL
    SELECT r.ticker, r.date, 'Close Z-Score 18', CASE WHEN r.k = 18 AND r.sd > 0 THEN (r.value - ema.e) / r.sd ELSE 0.0 END
    FROM r JOIN ema USING (ticker, metric, t) WHERE r.metric = 'Close' AND r.asset_type = 'Stocks'
    UNION ALL
    SELECT ticker, date, 'Channel Position Close 18', CASE WHEN hi = lo THEN 0.5 ELSE (close - lo) / (hi - lo) END
    FROM close_wide WHERE k = 18
)
SELECT f.date, s.sector, f.metric, avg(f.value) AS value,
       CASE WHEN tg.target >= 0 THEN 1 WHEN tg.target < 0 THEN 0 END AS label
FROM feats f JOIN sectors s USING (ticker) LEFT JOIN target tg USING (date)
WHERE f.value IS NOT NULL
GROUP BY f.date, s.sector, f.metric, tg.target
