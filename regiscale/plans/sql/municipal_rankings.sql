SELECT region_code, var_name, value,
    rank() OVER (PARTITION BY var_name, country ORDER BY value DESC) AS country_rank,
    rank() OVER (PARTITION BY var_name ORDER BY value DESC) AS overall_rank,
    cume_dist() OVER (PARTITION BY var_name ORDER BY value) AS overall_percentile
FROM (
    SELECT region_code, country, var_name, max(value) AS value
    FROM listed_facts WHERE resolution = 'LAU' AND family = 'collected' AND value IS NOT NULL GROUP BY ALL
)
