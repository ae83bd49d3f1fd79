-- uses: panel_base
r AS (
    SELECT asset_type, ticker, metric, date, t, value,
           stddev_samp(value) OVER w AS sd, count(value) OVER w AS k
    FROM series WHERE metric IN ('Close', 'Open')
    WINDOW w AS (PARTITION BY ticker, metric ORDER BY t ROWS BETWEEN 17 PRECEDING AND CURRENT ROW)
)
SELECT date, ticker, metric || ' STD 18' AS metric, sd AS value FROM r WHERE k = 18
