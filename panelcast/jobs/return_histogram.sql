-- uses: panel_base
t AS (SELECT target FROM target WHERE target IS NOT NULL),
b AS (SELECT min(target) AS lo, max(target) AS hi, count(*) AS n FROM t),
binned AS (
    SELECT least(CAST(floor((t.target - b.lo) / ((b.hi - b.lo) / 500)) AS INTEGER) + 1, 500) AS bin, count(*) AS c
    FROM t, b GROUP BY 1
)
SELECT g.bin, b.lo + (g.bin - 1) * (b.hi - b.lo) / 500 AS lower, b.lo + g.bin * (b.hi - b.lo) / 500 AS upper,
       coalesce(binned.c, 0) AS count, coalesce(binned.c, 0) / (b.n * (b.hi - b.lo) / 500) AS density
FROM range(1, 501) g(bin) CROSS JOIN b LEFT JOIN binned USING (bin)
