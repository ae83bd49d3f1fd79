-- uses: panel_base
last AS (SELECT * FROM idx ORDER BY date DESC LIMIT 10)
SELECT date, open, high, low, close, volume, max(volume) OVER () AS max_volume FROM last
