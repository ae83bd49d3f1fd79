SELECT m.model_name, g.config_id
FROM (SELECT DISTINCT model_name FROM run_log) m CROSS JOIN search_grid g
WHERE NOT EXISTS (SELECT 1 FROM run_log r WHERE r.model_name = m.model_name AND r.config_id = g.config_id)
