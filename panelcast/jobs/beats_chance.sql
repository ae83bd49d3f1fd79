WITH p AS (
    SELECT run_id, date, prediction, label FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, date ORDER BY fold DESC, t DESC) AS rn
        FROM predictions WHERE stage = 'holdout' AND role = 'test')
    WHERE rn = 1
),
common AS (
    SELECT date, row_number() OVER (ORDER BY date) - 1 AS i FROM (
        SELECT date FROM p GROUP BY date HAVING count(*) = (SELECT count(DISTINCT run_id) FROM p))
),
s AS (SELECT run_id, i, prediction, label FROM p JOIN common USING (date)),
n AS (SELECT count(*) AS n FROM common),
tries AS (
    SELECT a.run_id, k.i AS k, count(*) FILTER (WHERE a.prediction = b.label) AS hits
    FROM s a CROSS JOIN common k CROSS JOIN n JOIN s b ON b.run_id = a.run_id AND b.i = (a.i + k.i) % n.n GROUP BY ALL
),
best AS (SELECT k, max(hits) AS best FROM tries GROUP BY k),
own AS (SELECT run_id, count(*) AS sessions, count(*) FILTER (WHERE prediction = label) AS hits, count(*) FILTER (WHERE label = 1) AS always_up FROM s GROUP BY run_id)
SELECT o.run_id, o.sessions, o.hits, o.always_up, avg((t.hits >= o.hits)::INT) AS p_alone, avg((b.best >= o.hits)::INT) AS p_best
FROM own o JOIN tries t USING (run_id) JOIN best b USING (k) GROUP BY ALL
