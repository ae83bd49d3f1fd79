-- uses: panel_base
c AS (SELECT count(*) FILTER (WHERE target > 0) AS up, count(*) FILTER (WHERE target < 0) AS down,
             count(*) FILTER (WHERE target = 0) AS neutral FROM target WHERE target IS NOT NULL)
SELECT 'up' AS direction, up AS days FROM c
UNION ALL SELECT 'down', down FROM c
UNION ALL SELECT 'neutral', neutral FROM c WHERE neutral > 0
