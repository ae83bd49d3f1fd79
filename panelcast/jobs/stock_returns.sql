-- uses: panel_base
SELECT date, ticker, metric || ' PC' AS metric, value / nullif(prev, 0) - 1 AS value
FROM (SELECT *, lag(value) OVER (PARTITION BY ticker, metric ORDER BY t) AS prev
      FROM clean WHERE metric <> 'Volume')
WHERE prev IS NOT NULL
