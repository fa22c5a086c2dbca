WITH centred AS (
    SELECT *, median(value) OVER (PARTITION BY country, var_name) AS median
    FROM collected_values WHERE resolution = 'LAU' AND value IS NOT NULL
),
spread AS (
    SELECT *, median(abs(value - median)) OVER (PARTITION BY country, var_name) AS mad FROM centred
)
SELECT region_code, var_name, value, median, mad, round((value - median) / mad, 6) AS score
FROM spread WHERE mad > 0 AND abs(score) > 10
