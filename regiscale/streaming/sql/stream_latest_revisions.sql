SELECT region_code, var_name, year, revision_id, issued_at, confidence_level_id,
    change_kind = 'withdraw' AS is_withdrawn, CASE WHEN change_kind = 'set' THEN value END AS value, revisions
FROM winners
