WITH reported AS (
    SELECT region_id, var_name, value, confidence_level_id
    FROM collected_values WHERE resolution = 'LAU' AND value IS NOT NULL
),
means AS (
    SELECT parent_code, parent_level, var_name, avg(value) AS value
    FROM reported JOIN beneath USING (region_id) GROUP BY ALL
),
offers AS (
    SELECT region_id, var_name, value, 'LAU' AS origin, confidence_level_id, 4 AS depth FROM reported
    UNION ALL
    SELECT region_id, var_name, value, parent_level, 1, parent_depth
    FROM beneath JOIN means USING (parent_code, parent_level)
    UNION ALL
    SELECT region_id, unnest((SELECT list(var_name) FROM variables WHERE native_level = 'LAU')), NULL, NULL, NULL, -1
    FROM places
)
SELECT region_code, var_name, value, origin, confidence_level_id
FROM offers JOIN places USING (region_id) WHERE resolution = 'LAU'
QUALIFY row_number() OVER (PARTITION BY region_id, var_name ORDER BY depth DESC) = 1
