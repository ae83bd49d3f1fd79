-- uses: panel_base
o AS (
    SELECT asset_type, ticker, date, t, value AS open, lead(value) OVER w AS nxt, lead(t) OVER w AS nt
    FROM series WHERE metric = 'Open'
    WINDOW w AS (PARTITION BY ticker ORDER BY t)
)
SELECT date, ticker, 'Open Forward Lag' AS metric, nxt AS value FROM o
WHERE nt IS NOT NULL AND (open IS NOT NULL OR asset_type = 'Index')
UNION ALL
SELECT date, ticker, 'Open PC Forward Lag', nxt / nullif(open, 0) - 1 FROM o
WHERE nt IS NOT NULL AND open IS NOT NULL AND nxt IS NOT NULL AND asset_type = 'Stocks'
