SELECT * EXCLUDE (source_table) FROM observations WHERE source_table = 'staged_eucalc_data'
