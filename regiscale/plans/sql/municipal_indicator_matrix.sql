WITH indicators AS (
    SELECT * FROM facts JOIN variables USING (var_detail_id)
    WHERE var_name IN (
        'residents', 'land_area', 'built_area', 'workplaces', 'economic_output', 'road_haulage', 'dwellings',
        'cooling_energy'
    )
)
SELECT region_code,
    max(value) FILTER (var_name = 'residents') AS residents,
    max(value) FILTER (var_name = 'land_area') AS land_area,
    max(value) FILTER (var_name = 'built_area') AS built_area,
    max(value) FILTER (var_name = 'workplaces') AS workplaces,
    max(value) FILTER (var_name = 'economic_output') AS economic_output,
    max(value) FILTER (var_name = 'road_haulage') AS road_haulage,
    max(value) FILTER (var_name = 'dwellings') AS dwellings,
    max(value) FILTER (var_name = 'cooling_energy') AS cooling_energy,
    economic_output / nullif(residents, 0) AS output_per_resident,
    min(year) AS year, min(confidence_level_id) AS confidence_level_id
FROM places LEFT JOIN indicators USING (region_id) WHERE resolution = 'LAU' GROUP BY region_code
