-- uses: panel_base
last AS (SELECT * FROM idx ORDER BY date DESC LIMIT 101),
r AS (SELECT date, close / nullif(lag(close) OVER (ORDER BY date), 0) - 1 AS ret FROM last)
SELECT date, ret FROM r WHERE ret IS NOT NULL
