WITH known AS (
    SELECT region_id, pathway, year, max(value) AS value
    FROM facts JOIN variables USING (var_detail_id)
    WHERE var_name = 'eucalc_heat_emissions' AND year BETWEEN 2020 AND 2050
        AND pathway IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
),
years AS (
    SELECT region_id, pathway, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM known GROUP BY region_id, pathway
),
yearly AS (
    SELECT y.*,
        CASE WHEN a.year = b.year THEN a.value
             ELSE a.value + (b.value - a.value) * (y.year - a.year) / (b.year - a.year) END AS value,
        a.year <> b.year AS is_interpolated
    FROM years y
    ASOF JOIN known a ON a.region_id = y.region_id AND a.pathway = y.pathway AND a.year <= y.year
    ASOF JOIN known b ON b.region_id = y.region_id AND b.pathway = y.pathway AND b.year >= y.year
)
SELECT *, sum(value) OVER (PARTITION BY region_id, pathway ORDER BY year) AS cumulative FROM yearly
