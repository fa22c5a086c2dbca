WITH yearly AS (
    SELECT v.*, target.level AS target_level, unnest(coalesce(grid_years, [NULL]))::INT AS year
    FROM variables v JOIN levels own ON own.level = native_level JOIN levels target ON target.depth > own.depth
),
jobs AS (
    SELECT *, unnest(coalesce(grid_pathways, [NULL])) AS pathway FROM yearly
)
SELECT var_name, target_level, year, pathway, family,
    CASE WHEN family IN ('projection', 'impact') THEN 1 WHEN native_level = 'NUTS3' THEN 2
         WHEN native_level = 'NUTS2' THEN 3 ELSE 4 END AS wave,
    (
        SELECT count(*) FROM native_rows n
        WHERE n.var_name = j.var_name AND (j.year IS NULL OR n.year = j.year)
            AND (j.pathway IS NULL OR n.pathway = j.pathway)
    ) AS source_rows
FROM jobs j
