-- uses: panel_base
SELECT i.date, i.close, e.episode_id, e.name
FROM idx i LEFT JOIN market_episodes e
  ON i.date >= e.start_date AND (e.end_date IS NULL OR i.date <= e.end_date)
