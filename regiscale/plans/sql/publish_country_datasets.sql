SELECT country, resolution, region_code, var_name, var_unit, family, year, climate_experiment, pathway, value,
    confidence_level_id
FROM listed_facts
