-- uses: panel_base
last AS (SELECT * FROM idx ORDER BY date DESC LIMIT 100)
SELECT date, close, avg(close) OVER () AS mean_close FROM last
