SELECT parent_code AS region_code, var_name, count(*) AS regions, coalesce(sum(r.residents), 0) AS residents,
    avg(value) AS plain_mean, sum(value * r.residents) / nullif(sum(r.residents), 0) AS weighted_mean
FROM collected_values JOIN ancestors USING (region_id) LEFT JOIN regional_residents r USING (region_id)
WHERE method = 'AVG' AND value IS NOT NULL GROUP BY parent_code, var_name
