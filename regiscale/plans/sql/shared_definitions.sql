-- Terms that the statements in this folder build on.
WITH levels(level, depth, code_length) AS (
    VALUES ('NUTS0', 0, 2), ('NUTS1', 1, 3), ('NUTS2', 2, 4), ('NUTS3', 3, 5), ('LAU', 4, NULL)
),
variables AS (
    SELECT v.id AS var_detail_id, var_name, var_unit,
        CASE WHEN post_disagg_calculation_eq IS NOT NULL THEN 'derived'
             WHEN starts_with(var_name, 'cproj_') THEN 'projection'
             WHEN starts_with(var_name, 'cimp_') THEN 'impact'
             WHEN starts_with(var_name, 'eucalc_') THEN 'pathway'
             ELSE 'collected' END AS family,
        CASE WHEN family = 'collected' THEN original_resolution
             WHEN family = 'pathway' THEN 'NUTS0'
             WHEN family <> 'derived' THEN 'NUTS3' END AS native_level,
        CASE WHEN family = 'collected' THEN 'staged_collected_data'
             WHEN family = 'pathway' THEN 'staged_eucalc_data'
             WHEN family <> 'derived' THEN 'staged_climate_data' END AS home_table,
        CASE WHEN family = 'projection' THEN 'AVG'
             WHEN family = 'impact' THEN 'MAX'
             WHEN upper(var_aggregation_method) IN ('SUM', 'AVG', 'MIN', 'MAX')
             THEN upper(var_aggregation_method) END AS method,
        CASE WHEN family = 'projection' THEN range(2020, 2051, 5) || [2075, 2099]
             WHEN family = 'impact' AND starts_with(var_name, 'cimp_ts') THEN range(2025, 2051, 5) || [2075, 2100]
             WHEN family = 'pathway' THEN range(2020, 2051, 5) END AS grid_years,
        CASE WHEN family = 'pathway' THEN ['national', 'with_behavioural_changes'] END AS grid_pathways
    FROM var_details v LEFT JOIN original_resolutions o ON o.id = v.original_resolution_id
),
places AS (
    SELECT id AS region_id, region_code, resolution, left(region_code, 2) AS country FROM regions
),
beneath AS (
    SELECT region_id, left(region_code, above.code_length) AS parent_code, above.level AS parent_level,
        above.depth AS parent_depth
    FROM places JOIN levels own ON own.level = resolution JOIN levels above ON above.depth < own.depth
),
ancestors AS (
    SELECT b.region_id, parent_code, parent_level, p.region_id AS parent_id
    FROM beneath b JOIN places p ON p.region_code = parent_code AND p.resolution = parent_level
),
observations AS (
    SELECT source_table, region_id, var_detail_id, confidence_level_id, proxy_detail_id, year,
        CASE WHEN isfinite(value) THEN value END AS value, climate_experiment, pathway
    FROM (
        SELECT 'processed_data' AS source_table, * FROM processed_data
        UNION ALL BY NAME SELECT 'staged_collected_data' AS source_table, * FROM staged_collected_data
        UNION ALL BY NAME SELECT 'staged_climate_data' AS source_table, * FROM staged_climate_data
        UNION ALL BY NAME SELECT 'staged_eucalc_data' AS source_table, * FROM staged_eucalc_data
    )
),
facts AS (
    SELECT * EXCLUDE (source_table) FROM observations WHERE source_table = 'processed_data'
),
described AS (
    SELECT *,
        (grid_years IS NULL OR list_contains(grid_years, year))
        AND (grid_pathways IS NULL OR list_contains(grid_pathways, pathway)) AS on_grid
    FROM observations JOIN places USING (region_id) JOIN variables USING (var_detail_id)
),
listed_facts AS (
    SELECT * FROM described WHERE source_table = 'processed_data'
),
native_rows AS (
    SELECT * FROM described WHERE source_table = home_table AND resolution = native_level
),
collected_values AS (
    SELECT region_id, region_code, country, resolution, var_name, method,
        max(value) AS value, min(confidence_level_id) AS confidence_level_id
    FROM native_rows WHERE family = 'collected' GROUP BY ALL
),
municipal_residents AS (
    SELECT * FROM collected_values WHERE var_name = 'residents' AND resolution = 'LAU'
),
regional_residents AS (
    SELECT region_id, greatest(value, 0) AS residents FROM municipal_residents
    UNION ALL
    SELECT parent_id, sum(greatest(value, 0)) FROM municipal_residents JOIN ancestors USING (region_id) GROUP BY ALL
),
rollups AS (
    SELECT source_table, parent_id AS region_id, var_detail_id, min(confidence_level_id) AS confidence_level_id,
        proxy_detail_id, min(year) AS year,
        round(CAST(CASE method WHEN 'SUM' THEN fsum(value) WHEN 'AVG' THEN favg(value) WHEN 'MIN' THEN min(value)
            ELSE max(value) END AS DECIMAL(38, 12)), 5)::DOUBLE AS value,
        climate_experiment, NULL::VARCHAR AS pathway, count(*) AS source_rows
    FROM native_rows JOIN ancestors USING (region_id)
    WHERE method IS NOT NULL
    GROUP BY source_table, parent_id, var_detail_id, method, proxy_detail_id, climate_experiment,
        CASE WHEN family <> 'collected' THEN year END
),
loaded AS (
    SELECT * FROM observations WHERE source_table <> 'processed_data'
    UNION ALL SELECT * EXCLUDE (source_rows) FROM rollups
),
listed_revisions AS (
    SELECT DISTINCT revision_id, region_id, region_code, country, var_detail_id, var_name, change_kind,
        confidence_level_id, proxy_detail_id, year, CASE WHEN isfinite(value) THEN value END AS value,
        issued_at, received_at
    FROM collected_revisions JOIN places USING (region_code) JOIN variables USING (var_name)
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY region_id, var_detail_id, year) AS revisions
    FROM listed_revisions
    WHERE change_kind IN ('set', 'withdraw') AND issued_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY region_id, var_detail_id, year ORDER BY issued_at DESC, revision_id DESC
    ) = 1
),
revised AS (
    SELECT region_id, var_detail_id, confidence_level_id, proxy_detail_id, year, value
    FROM observations s
    WHERE source_table = 'staged_collected_data' AND NOT EXISTS (
        SELECT 1 FROM winners w
        WHERE w.region_id = s.region_id AND w.var_detail_id = s.var_detail_id AND w.year IS NOT DISTINCT FROM s.year
    )
    UNION ALL
    SELECT region_id, var_detail_id, confidence_level_id, proxy_detail_id, year, value
    FROM winners WHERE change_kind = 'set'
)
