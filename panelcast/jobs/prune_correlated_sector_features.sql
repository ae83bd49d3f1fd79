-- uses: panel_base
sectors AS (SELECT ticker, sector FROM sector_lookup WHERE sector <> 'N/A'),
feats AS (
    SELECT ticker, t, metric || ' PC' AS metric, value / nullif(lag(value) OVER w, 0) - 1 AS value,
           lag(value) OVER w IS NOT NULL AS ok
    FROM clean WHERE metric IN ('Close', 'High', 'Low', 'Open')
    WINDOW w AS (PARTITION BY ticker, metric ORDER BY t)
),
vals AS (
    SELECT ticker, t, metric, value FROM feats WHERE ok AND value IS NOT NULL
    UNION ALL SELECT ticker, t, 'Volume', value FROM clean WHERE metric = 'Volume'
),
s AS (SELECT metric, sector, t, avg(value) AS v FROM vals JOIN sectors USING (ticker) GROUP BY ALL),
pairs AS (
    SELECT a.metric, a.sector AS sa, b.sector AS sb,
           covar_samp(a.v, b.v) / nullif(stddev_samp(a.v) * stddev_samp(b.v), 0) AS corr, count(*) AS n
    FROM s a JOIN s b ON a.metric = b.metric AND a.t = b.t AND a.sector < b.sector GROUP BY ALL
),
dropped AS (SELECT DISTINCT metric, sb AS sector FROM pairs WHERE n >= 2 AND abs(corr) > 0.9)
SELECT k.metric, k.sector, d.sector IS NULL AS kept
FROM (SELECT DISTINCT metric, sector FROM s) k LEFT JOIN dropped d USING (metric, sector)
