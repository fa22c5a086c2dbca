WITH stored AS (
    SELECT * FROM listed_facts WHERE resolution = native_level
),
sides AS (
    SELECT region_code, var_name, year, climate_experiment, pathway,
        count(*) FILTER (source_table = 'processed_data') AS old_rows,
        count(*) FILTER (source_table <> 'processed_data') AS new_rows,
        max(value) FILTER (source_table = 'processed_data') AS old_value,
        max(value) FILTER (source_table <> 'processed_data') AS new_value
    FROM (SELECT * FROM stored UNION ALL SELECT * FROM native_rows) GROUP BY ALL
)
SELECT region_code, var_name, year, climate_experiment, pathway,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
    old_value, new_value
FROM sides WHERE old_rows = 0 OR new_rows = 0 OR old_value IS DISTINCT FROM new_value
