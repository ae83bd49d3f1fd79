-- uses: panel_base
kept AS (SELECT ticker, t, ret FROM stock_ret WHERE has_prev AND ret IS NOT NULL),
leaving AS (
    SELECT b.ticker FROM kept a JOIN kept b ON a.t = b.t AND a.ticker < b.ticker GROUP BY a.ticker, b.ticker
    HAVING abs(covar_samp(a.ret, b.ret) / nullif(stddev_samp(a.ret) * stddev_samp(b.ret), 0)) > 0.95
),
staying AS (SELECT * FROM clean WHERE ticker NOT IN (SELECT ticker FROM leaving))
SELECT date, 'Stocks' AS asset_type, ticker, metric, value FROM staying
UNION ALL
SELECT date, 'Stocks', ticker, metric || ' PC', value / nullif(lag(value) OVER (PARTITION BY ticker, metric ORDER BY t), 0) - 1
FROM staying WHERE metric <> 'Volume'
UNION ALL
SELECT date, asset_type, ticker, metric, value FROM series WHERE asset_type = 'Index' AND value IS NOT NULL
