WITH expected AS (
    SELECT country, resolution, unnest((SELECT list(var_name) FROM variables)) AS var_name, regions
    FROM (SELECT country, resolution, count(*) AS regions FROM places GROUP BY ALL)
)
SELECT country, resolution, var_name, regions, count(DISTINCT region_id) AS covered_regions, count(value) AS fact_rows,
    count(DISTINCT region_id) / regions AS coverage, min(confidence_level_id) AS lowest_confidence,
    avg(confidence_level_id) AS mean_confidence
FROM expected LEFT JOIN (SELECT * FROM listed_facts WHERE value IS NOT NULL) USING (country, resolution, var_name)
GROUP BY country, resolution, var_name, regions
