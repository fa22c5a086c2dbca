WITH failed AS (
    SELECT var_detail_id, target_resolution, year, pathway
    FROM job_log JOIN variables USING (var_name)
    GROUP BY ALL HAVING bool_or(status = 'failed') AND NOT bool_or(status = 'finished')
)
SELECT f.* FROM facts f LEFT JOIN places p ON p.region_id = f.region_id
WHERE NOT EXISTS (
    SELECT 1 FROM failed j
    WHERE j.var_detail_id = f.var_detail_id AND (j.target_resolution IS NULL OR j.target_resolution = p.resolution)
        AND (j.year IS NULL OR j.year = f.year) AND (j.pathway IS NULL OR j.pathway = f.pathway)
)
