-- uses: panel_base
n AS (SELECT n - 1 AS n FROM ncal)
SELECT date, t, CASE WHEN t < (SELECT n - CAST(ceil(0.2 * n) AS BIGINT) FROM n) THEN 'train' ELSE 'test' END AS role
FROM cal WHERE t < (SELECT n FROM n)
