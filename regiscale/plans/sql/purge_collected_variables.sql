SELECT * FROM facts
WHERE var_detail_id NOT IN (SELECT id FROM var_details WHERE NOT regexp_matches(var_name, '^(eucalc|cimp|cproj)_'))
