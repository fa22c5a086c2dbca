SELECT a.region_id, var_detail_id, least(confidence_level_id, 3) AS confidence_level_id, proxy_detail_id, year, value,
    climate_experiment
FROM native_rows n JOIN ancestors a ON a.parent_id = n.region_id
WHERE family IN ('projection', 'impact') AND on_grid
