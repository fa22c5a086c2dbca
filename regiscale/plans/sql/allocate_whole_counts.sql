WITH totals AS (
    SELECT region_id AS parent_id, var_name, year, trunc(max(value))::HUGEINT AS total
    FROM native_rows WHERE family = 'collected' AND var_unit = 'number' AND value IS NOT NULL GROUP BY ALL
),
counted AS (
    SELECT parent_id, p.region_code, trunc(greatest(value, 0))::HUGEINT AS residents
    FROM places p JOIN ancestors USING (region_id) LEFT JOIN municipal_residents USING (region_id)
    WHERE p.resolution = 'LAU'
),
weighted AS (
    SELECT *, CASE WHEN max(residents) OVER (PARTITION BY parent_id) = 0 THEN 1 ELSE residents END AS weight
    FROM counted
),
quotas AS (
    SELECT *, abs(total) * weight // sum(weight) OVER source AS whole,
        abs(total) * weight % sum(weight) OVER source AS rest
    FROM totals JOIN weighted USING (parent_id)
    WINDOW source AS (PARTITION BY parent_id, var_name, year)
)
SELECT region_code, var_name, year,
    (sign(total) * (whole + (
        row_number() OVER (source ORDER BY rest DESC, region_code) <= abs(total) - sum(whole) OVER source
    )::INT))::BIGINT AS amount
FROM quotas
WINDOW source AS (PARTITION BY parent_id, var_name, year)
