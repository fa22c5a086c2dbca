WITH compared AS (
    SELECT region_code, var_name, year, max(value) FILTER (pathway = 'national') AS national,
        max(value) FILTER (pathway = 'with_behavioural_changes') AS behavioural
    FROM listed_facts WHERE family = 'pathway' AND year IS NOT NULL GROUP BY ALL
),
population AS (
    SELECT region_code, max(value) AS residents FROM listed_facts WHERE var_name = 'residents' GROUP BY ALL
)
SELECT region_code, var_name, year, "national", behavioural, "national" - behavioural AS saving,
    saving / nullif("national", 0) AS saving_share, saving / nullif(residents, 0) AS saving_per_resident
FROM compared LEFT JOIN population USING (region_code) WHERE saving IS NOT NULL
