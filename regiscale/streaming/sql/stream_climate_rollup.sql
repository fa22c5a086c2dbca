SELECT * EXCLUDE (source_table, pathway) FROM rollups WHERE source_table = 'staged_climate_data'
