-- uses: panel_base
sectors AS (SELECT ticker, sector FROM sector_lookup WHERE sector <> 'N/A'),
r AS (SELECT * FROM stock_ret WHERE has_prev AND ret IS NOT NULL
      AND t >= greatest(1, (SELECT n - 101 FROM ncal)) AND t <= (SELECT n - 2 FROM ncal)),
m AS (
    SELECT date, sector, avg(ret) AS value FROM r JOIN sectors USING (ticker) GROUP BY ALL
    UNION ALL
    SELECT date, 'Market', avg(ret) FROM r GROUP BY date
)
SELECT date, sector, CASE WHEN count(*) OVER w = 10 THEN avg(value) OVER w END AS value
FROM m WINDOW w AS (PARTITION BY sector ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
