WITH published AS (
    SELECT DISTINCT region_id, var_name, year, climate_experiment, pathway, value, confidence_level_id
    FROM listed_facts WHERE on_grid AND value IS NOT NULL
),
lists AS (
    SELECT region_id, list(
        struct_pack(var_name, year, climate_experiment, pathway, value, confidence_level_id)
        ORDER BY var_name, year NULLS FIRST, climate_experiment NULLS FIRST, pathway NULLS FIRST,
            value, confidence_level_id
    ) AS entries
    FROM published GROUP BY region_id
)
SELECT region_code, resolution, coalesce(len(entries), 0)::INT AS fact_count, coalesce(entries, []) AS facts
FROM places LEFT JOIN lists USING (region_id)
