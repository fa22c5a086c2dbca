WITH impacts AS (
    SELECT region_id, country, var_name, climate_experiment, year, max(value) AS impact
    FROM native_rows WHERE family = 'impact' AND value IS NOT NULL GROUP BY ALL
),
inhabited AS (
    SELECT *, coalesce(residents, 0) AS people,
        max(impact) OVER (PARTITION BY country, var_name, climate_experiment, year) AS worst
    FROM impacts LEFT JOIN regional_residents USING (region_id)
)
SELECT country, var_name, climate_experiment, year, sum(people) AS residents,
    sum(impact * people) / nullif(sum(people), 0) AS mean_impact, max(impact) AS worst_impact,
    coalesce(sum(people) FILTER (impact >= worst / 2), 0) AS exposed_residents
FROM inhabited GROUP BY ALL
