WITH receivers AS (
    SELECT region_code, parent_id, confidence_level_id, coalesce(value, 0) AS weight,
        sum(coalesce(value, 0)) OVER (PARTITION BY parent_id) AS total,
        count(*) OVER (PARTITION BY parent_id) AS siblings
    FROM municipal_residents JOIN ancestors USING (region_id)
)
SELECT r.region_code, var_name, year,
    CASE WHEN total = 0 THEN value / siblings ELSE value * weight / total END AS value,
    least(n.confidence_level_id, r.confidence_level_id) AS confidence_level_id, total = 0 AS is_bad_proxy
FROM native_rows n JOIN receivers r ON r.parent_id = n.region_id
WHERE family = 'collected' AND resolution = 'NUTS3' AND method = 'SUM'
