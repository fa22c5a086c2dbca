WITH states AS (
    SELECT 'old' AS state, region_id, var_detail_id, value, confidence_level_id
    FROM observations WHERE source_table = 'staged_collected_data'
    UNION ALL SELECT 'new', region_id, var_detail_id, value, confidence_level_id FROM revised
    UNION ALL SELECT 'touched', region_id, var_detail_id, NULL, NULL FROM winners
),
totals AS (
    SELECT state, parent_code, var_name, min(confidence_level_id) AS confidence,
        round(CAST(CASE method WHEN 'SUM' THEN fsum(value) WHEN 'AVG' THEN favg(value) WHEN 'MIN' THEN min(value)
            ELSE max(value) END AS DECIMAL(38, 12)), 5)::DOUBLE AS total
    FROM states JOIN places USING (region_id) JOIN variables USING (var_detail_id) JOIN ancestors USING (region_id)
    WHERE family = 'collected' AND resolution = native_level AND method IS NOT NULL
    GROUP BY state, parent_code, var_name, method
)
SELECT parent_code AS region_code, var_name, max(total) FILTER (state = 'old') AS old_value,
    max(total) FILTER (state = 'new') AS new_value, max(confidence) FILTER (state = 'new') AS new_confidence
FROM totals GROUP BY ALL HAVING bool_or(state = 'touched')
