-- uses: panel_base
inside AS (
    SELECT e.episode_id, i.date, i.close,
           i.close / max(i.close) OVER (PARTITION BY e.episode_id ORDER BY i.date) - 1 AS dd
    FROM market_episodes e JOIN idx i
      ON i.date >= e.start_date AND (e.end_date IS NULL OR i.date <= e.end_date) AND i.close IS NOT NULL
),
s AS (
    SELECT episode_id, count(*) AS sessions, arg_min(close, date) AS first_close,
           arg_max(close, date) AS last_close, min(dd) AS max_drawdown
    FROM inside GROUP BY episode_id
)
SELECT e.episode_id, e.name, coalesce(s.sessions, 0) AS sessions, s.first_close, s.last_close,
       s.last_close / nullif(s.first_close, 0) - 1 AS ret, s.max_drawdown
FROM market_episodes e LEFT JOIN s USING (episode_id)
