SELECT DISTINCT region_id, var_detail_id, confidence_level_id, proxy_detail_id, year, value, climate_experiment, pathway
FROM native_rows WHERE family = 'collected'
