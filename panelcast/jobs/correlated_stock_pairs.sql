-- uses: panel_base
kept AS (SELECT ticker, date, t, ret FROM stock_ret WHERE has_prev AND ret IS NOT NULL),
pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b,
           covar_samp(a.ret, b.ret) / nullif(stddev_samp(a.ret) * stddev_samp(b.ret), 0) AS corr, count(*) AS n
    FROM kept a JOIN kept b ON a.t = b.t AND a.ticker < b.ticker GROUP BY ALL
)
SELECT ticker_a, ticker_b, corr, n FROM pairs WHERE abs(corr) > 0.95
