SELECT DISTINCT revision_id, region_id, var_detail_id,
    CASE WHEN region_id IS NOT NULL AND var_detail_id IS NOT NULL THEN 'ok'
         WHEN region_id IS NOT NULL THEN 'unknown_variable'
         WHEN var_detail_id IS NOT NULL THEN 'unknown_region'
         ELSE 'unknown_both' END AS status
FROM collected_revisions LEFT JOIN places USING (region_code) LEFT JOIN variables USING (var_name)
