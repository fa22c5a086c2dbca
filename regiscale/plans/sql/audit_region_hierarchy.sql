WITH parents AS (
    SELECT parent_code AS region_code, parent_level AS resolution, count(*) AS regions_beneath,
        bool_or(places.resolution = 'LAU') AS has_municipality
    FROM beneath JOIN places USING (region_id) GROUP BY parent_code, parent_level
)
SELECT region_code, resolution, 'unlisted' AS problem, regions_beneath
FROM parents ANTI JOIN places USING (region_code, resolution)
UNION ALL
SELECT region_code, resolution, 'no_municipality', coalesce(regions_beneath, 0)
FROM places LEFT JOIN parents USING (region_code, resolution)
WHERE resolution IN ('NUTS0', 'NUTS1', 'NUTS2', 'NUTS3') AND has_municipality IS NOT TRUE
