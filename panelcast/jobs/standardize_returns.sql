-- uses: panel_base
n AS (SELECT n - 1 AS n FROM ncal),
cut AS (SELECT n - CAST(ceil(0.2 * n) AS BIGINT) AS cut FROM n),
rows AS (SELECT b.ticker, b.date, c.t, b.close FROM bars b JOIN cal c USING (date) WHERE b.asset_type = 'Stocks'),
r AS (
    SELECT ticker, date, t,
           CASE WHEN lag(t) OVER w = t - 1 THEN close / nullif(lag(close) OVER w, 0) - 1 END AS ret
    FROM rows WINDOW w AS (PARTITION BY ticker ORDER BY t)
),
s AS (
    SELECT r.*, avg(ret) FILTER (WHERE t < (SELECT cut FROM cut)) OVER (PARTITION BY ticker) AS m,
           stddev_pop(ret) FILTER (WHERE t < (SELECT cut FROM cut)) OVER (PARTITION BY ticker) AS sd
    FROM r WHERE ret IS NOT NULL
)
SELECT ticker, date, CASE WHEN sd = 0 OR sd IS NULL THEN ret - m ELSE (ret - m) / sd END AS z FROM s
