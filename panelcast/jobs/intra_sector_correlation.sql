-- uses: panel_base
m AS (SELECT ticker FROM sector_lookup WHERE sector = 'Technology'),
k AS (SELECT ticker, t, ret FROM stock_ret WHERE has_prev AND ret IS NOT NULL AND ticker IN (SELECT ticker FROM m))
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b,
       CASE WHEN count(*) >= 2 THEN covar_samp(a.ret, b.ret) / nullif(stddev_samp(a.ret) * stddev_samp(b.ret), 0) END AS corr
FROM k a JOIN k b ON a.t = b.t GROUP BY ALL
