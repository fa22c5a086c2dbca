WITH candidates AS (
    SELECT parent_id, var_name, sum(value) AS value
    FROM collected_values JOIN ancestors USING (region_id)
    WHERE resolution = 'LAU' AND method = 'SUM' AND value IS NOT NULL GROUP BY ALL
)
SELECT t.var_name AS target_name, c.var_name AS candidate_name, count(*) AS regions,
    CASE WHEN count(DISTINCT t.value) > 1 AND count(DISTINCT c.value) > 1 THEN corr(t.value, c.value) END AS correlation
FROM collected_values t JOIN candidates c ON c.parent_id = t.region_id
WHERE t.resolution = 'NUTS3' AND t.value IS NOT NULL
GROUP BY ALL HAVING count(*) >= 3
