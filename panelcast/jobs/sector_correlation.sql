-- uses: panel_base
sectors AS (SELECT ticker, sector FROM sector_lookup WHERE sector <> 'N/A'),
s AS (SELECT sector, t, avg(ret) AS r FROM stock_ret JOIN sectors USING (ticker)
      WHERE has_prev AND ret IS NOT NULL GROUP BY ALL)
SELECT a.sector AS sector_a, b.sector AS sector_b,
       CASE WHEN count(*) >= 2 THEN covar_samp(a.r, b.r) / nullif(stddev_samp(a.r) * stddev_samp(b.r), 0) END AS corr
FROM s a JOIN s b ON a.t = b.t GROUP BY ALL
