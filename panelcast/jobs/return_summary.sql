-- uses: panel_base
SELECT count(target) AS n, avg(target) AS mean, stddev_samp(target) AS std, min(target) AS min, max(target) AS max
FROM target WHERE target IS NOT NULL
