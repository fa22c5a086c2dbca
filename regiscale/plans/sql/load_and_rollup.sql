SELECT * EXCLUDE (source_table) FROM loaded
