-- uses: panel_base
SELECT g.ticker, g.metric, g.missing, c.date AS first_missing
FROM gap_stats g LEFT JOIN cal c ON c.t = g.first_missing_t
