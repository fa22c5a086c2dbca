WITH paused AS (
    SELECT *,
        epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY country, var_name ORDER BY received_at))
        > 30 * 60 * 1000000 AS follows_pause
    FROM listed_revisions
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY country, var_name ORDER BY received_at) AS burst
    FROM paused
)
SELECT country, var_name, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS revisions,
    count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 86400000000) AS late_revisions
FROM numbered GROUP BY country, var_name, burst
