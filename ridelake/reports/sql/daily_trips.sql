-- Trips per date, their change and a moving mean over seven listed dates.
WITH days AS (
    SELECT CAST(started_at AS DATE) AS started_at_date, count(*) AS trips
    FROM trips WHERE started_at IS NOT NULL GROUP BY ALL
)
SELECT started_at_date, trips,
    trips - lag(trips) OVER (ORDER BY started_at_date) AS delta,
    avg(trips) OVER (ORDER BY started_at_date ROWS 6 PRECEDING) AS moving_avg_7
FROM days
