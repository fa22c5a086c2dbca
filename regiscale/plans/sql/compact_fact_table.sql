SELECT *, count(*) OVER same_key AS stored_rows, count(DISTINCT value) OVER same_key > 1 AS has_conflict
FROM facts
WINDOW same_key AS (PARTITION BY region_id, var_detail_id, year, climate_experiment, pathway)
QUALIFY row_number() OVER (
    same_key ORDER BY value IS NULL, confidence_level_id DESC, value DESC, proxy_detail_id NULLS LAST
) = 1
