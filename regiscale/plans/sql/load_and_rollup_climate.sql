SELECT * EXCLUDE (source_table) FROM loaded WHERE source_table = 'staged_climate_data'
