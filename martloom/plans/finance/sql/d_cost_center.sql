SELECT rank() OVER (ORDER BY cost_center_id NULLS LAST) AS cost_center_key, * FROM ${cost_centers}
