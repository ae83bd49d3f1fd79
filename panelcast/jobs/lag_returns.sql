-- uses: panel_base
r AS (
    SELECT ticker, metric, date, t,
           value / nullif(lag(value) OVER w, 0) - 1 AS r, lag(value) OVER w IS NOT NULL AS ok
    FROM clean WHERE metric IN ('Close', 'Open')
    WINDOW w AS (PARTITION BY ticker, metric ORDER BY t)
)
SELECT date, ticker, metric || ' PC Lag 2' AS metric, lag(r, 2) OVER w2 AS value
FROM r
WINDOW w2 AS (PARTITION BY ticker, metric ORDER BY t)
QUALIFY coalesce(lag(ok, 2) OVER w2, false)
