SELECT region_code, var_name, climate_experiment, count(*)::INT AS years, min(year) AS first_year,
    max(year) AS last_year, arg_max(value, year) - arg_min(value, year) AS total_change,
    10 * regr_slope(value, year) AS trend_per_decade
FROM (
    SELECT region_code, var_name, climate_experiment, year, max(value) AS value
    FROM native_rows WHERE family IN ('projection', 'impact') AND year IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
GROUP BY ALL HAVING count(*) >= 2
