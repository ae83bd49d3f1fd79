-- uses: panel_base
SELECT date, t, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week FROM cal
