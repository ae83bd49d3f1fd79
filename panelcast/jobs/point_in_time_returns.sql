WITH r AS (
    SELECT DISTINCT ticker, date, published_at, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
    FROM daily_bars WHERE asset_type = 'Stocks'
),
final AS (SELECT ticker, date, arg_max_null(close, published_at) AS close FROM r GROUP BY ALL),
evening AS (
    SELECT d.ticker, d.date AS d, r.date AS e, arg_max_null(r.close, r.published_at) AS close
    FROM (SELECT DISTINCT ticker, date FROM r) d
    JOIN r ON r.ticker = d.ticker AND r.date <= d.date AND r.date > d.date - 120 AND r.published_at < (d.date + 1)::TIMESTAMP AT TIME ZONE 'UTC'
    GROUP BY ALL
),
today AS (SELECT ticker, d, close FROM evening WHERE e = d AND close IS NOT NULL),
before AS (SELECT ticker, d, max(e) AS e, arg_max(close, e) AS close FROM evening WHERE e < d AND close IS NOT NULL GROUP BY ALL)
SELECT t.ticker, t.d AS date, b.e AS previous_date, t.close / nullif(b.close, 0) - 1 AS known_return,
       f.close / nullif(g.close, 0) - 1 AS final_return
FROM today t LEFT JOIN before b USING (ticker, d) LEFT JOIN final f ON f.ticker = t.ticker AND f.date = t.d
LEFT JOIN final g ON g.ticker = t.ticker AND g.date = b.e
