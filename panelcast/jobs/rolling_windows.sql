-- uses: panel_base
n AS (SELECT n - 1 AS n, n - 1 - CAST(ceil(0.2 * (n - 1)) AS BIGINT) AS nt FROM ncal),
w AS (SELECT i, nt FROM n, range(200, (SELECT n - 40 FROM n), 40) r(i))
SELECT w.i AS window_start, a.date AS train_first, b.date AS train_last, c.date AS test_first, d.date AS test_last,
       CASE WHEN w.i <= w.nt THEN 'train' ELSE 'test' END AS segment
FROM w LEFT JOIN cal a ON a.t = w.i - 200 LEFT JOIN cal b ON b.t = w.i - 1
LEFT JOIN cal c ON c.t = w.i LEFT JOIN cal d ON d.t = w.i + 39
