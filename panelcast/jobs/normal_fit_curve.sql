-- uses: panel_base
m AS (SELECT avg(target) AS mu, stddev_samp(target) AS s, min(target) AS lo, max(target) AS hi
      FROM target WHERE target IS NOT NULL),
g AS (SELECT CAST(i AS INTEGER) AS i, lo + i * (hi - lo) / 249 AS x, mu, s FROM range(0, 250) r(i), m)
SELECT i, x, CASE WHEN s > 0 THEN exp(-power((x - mu) / s, 2) / 2) / (s * sqrt(2 * pi())) END AS density FROM g
