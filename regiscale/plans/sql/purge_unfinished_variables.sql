SELECT * FROM facts
WHERE var_detail_id NOT IN (
    SELECT id FROM var_details
    WHERE NOT regexp_matches(var_name, '^(cimp|cproj)_') AND var_name NOT IN (
        SELECT var_name FROM job_log WHERE status = 'finished' AND coalesce(target_resolution, 'LAU') = 'LAU'
    )
)
