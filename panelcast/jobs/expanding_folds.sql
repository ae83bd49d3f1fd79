-- uses: panel_base
n AS (SELECT n - 1 - CAST(ceil(0.2 * (n - 1)) AS BIGINT) AS nt FROM ncal),
s AS (SELECT nt, nt // 6 AS s FROM n)
SELECT CAST(j AS INTEGER) AS fold, nt - (5 - j) * s AS train_rows, nt - (5 - j) * s AS valid_first,
       nt - (5 - j) * s + s - 1 AS valid_last
FROM s, range(0, 5) r(j)
