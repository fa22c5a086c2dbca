WITH compared AS (
    SELECT * REPLACE (CASE WHEN family <> 'collected' THEN year END AS year)
    FROM listed_facts WHERE on_grid AND method IS NOT NULL AND native_level IS NOT NULL
),
parents AS (
    SELECT region_code AS parent_code, child.level AS child_level, var_name, year, climate_experiment, pathway,
        max(value) AS parent_value
    FROM compared JOIN levels own ON own.level = resolution JOIN levels child ON child.depth > own.depth
    WHERE native_level IN (own.level, child.level) GROUP BY ALL
),
children AS (
    SELECT parent_code, resolution AS child_level, var_name, year, climate_experiment, pathway,
        CASE any_value(method) WHEN 'SUM' THEN sum(value) WHEN 'AVG' THEN avg(value) WHEN 'MIN' THEN min(value)
            ELSE max(value) END AS children_value,
        count(*) AS child_rows
    FROM compared JOIN beneath USING (region_id)
    WHERE native_level IN (resolution, parent_level) GROUP BY ALL
),
paired AS (
    SELECT parent_code, child_level, var_name, year, climate_experiment, pathway, max(parent_value) AS parent_value,
        max(children_value) AS children_value, coalesce(max(child_rows), 0) AS child_rows
    FROM (SELECT * FROM parents UNION ALL BY NAME SELECT * FROM children) GROUP BY ALL
)
SELECT *,
    CASE WHEN parent_value IS NULL THEN 'no_parent'
         WHEN children_value IS NULL THEN 'no_children'
         WHEN abs(parent_value - children_value) <= 0.00001 + 1e-9 * abs(parent_value) THEN 'ok'
         ELSE 'mismatch' END AS status
FROM paired
