SELECT * FROM (
    SELECT s.*,
        CASE WHEN region_code IS NULL THEN 'unknown_region'
             WHEN var_name IS NULL THEN 'unknown_variable'
             WHEN home_table IS DISTINCT FROM source_table THEN 'wrong_table'
             WHEN native_level IS DISTINCT FROM resolution THEN 'wrong_level'
             WHEN value IS NULL THEN 'null_value'
             WHEN count(*) OVER (
                 PARTITION BY source_table, s.region_id, s.var_detail_id, year, climate_experiment, pathway
             ) > 1
             THEN 'repeated_key' END AS reason
    FROM observations s
    LEFT JOIN places p ON p.region_id = s.region_id
    LEFT JOIN variables v ON v.var_detail_id = s.var_detail_id
    WHERE source_table <> 'processed_data'
)
WHERE reason IS NOT NULL
