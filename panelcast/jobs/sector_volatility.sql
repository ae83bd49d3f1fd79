-- uses: panel_base recursive
ser AS (SELECT asset_type, ticker, metric, date, t, value FROM series WHERE metric = 'Close'),
full_series AS (SELECT ticker, metric FROM ser GROUP BY ticker, metric HAVING count(value) = count(*)),
ema(ticker, metric, t, e) AS (
    SELECT s.ticker, s.metric, s.t, s.value FROM ser s JOIN full_series f USING (ticker, metric) WHERE s.t = 0
    UNION ALL
    SELECT s.ticker, s.metric, s.t, (2.0 / 29.0) * s.value + (1 - (2.0 / 29.0)) * ema.e
    FROM ema JOIN ser s ON s.ticker = ema.ticker AND s.metric = ema.metric AND s.t = ema.t + 1
),
r AS (
    SELECT ticker, date, t, stddev_samp(value) OVER w AS sd, count(value) OVER w AS k FROM ser
    WINDOW w AS (PARTITION BY ticker ORDER BY t ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
),
v AS (
    SELECT r.ticker, r.date, r.sd / nullif(ema.e, 0) AS value FROM r JOIN ema USING (ticker, t)
    WHERE r.k = 28 AND r.t >= 27 AND r.t <= (SELECT n - 2 FROM ncal)
),
sectors AS (SELECT ticker, sector FROM sector_lookup WHERE sector <> 'N/A')
SELECT date, sector, avg(value) AS value FROM v JOIN sectors USING (ticker) WHERE value IS NOT NULL GROUP BY ALL
UNION ALL
SELECT date, 'Market', avg(value) FROM v WHERE value IS NOT NULL GROUP BY date
