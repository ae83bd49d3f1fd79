-- uses: panel_base recursive
ser AS (SELECT ticker, metric, date, t, value FROM series WHERE metric IN ('Close', 'Open')),
full_series AS (SELECT ticker, metric FROM ser GROUP BY ticker, metric HAVING count(value) = count(*)),
ema(ticker, metric, t, e) AS (
    SELECT s.ticker, s.metric, s.t, s.value FROM ser s JOIN full_series f USING (ticker, metric) WHERE s.t = 0
    UNION ALL
    SELECT s.ticker, s.metric, s.t, (2.0 / 19.0) * s.value + (1 - (2.0 / 19.0)) * ema.e
    FROM ema JOIN ser s ON s.ticker = ema.ticker AND s.metric = ema.metric AND s.t = ema.t + 1
)
SELECT s.date, s.ticker, s.metric || ' EMA 18' AS metric, ema.e AS value
FROM ema JOIN ser s USING (ticker, metric, t)
