SELECT value FROM facts JOIN variables USING (var_detail_id)
WHERE var_name = 'cimp_past_storm_damage' AND year IS NULL AND climate_experiment IS NULL AND confidence_level_id = 3
