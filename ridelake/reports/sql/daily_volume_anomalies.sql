-- Each day's trips against the median of the active days in the two weeks before.
WITH days AS (
    SELECT CAST(started_at AS DATE) AS day, count(*) AS n
    FROM trips WHERE started_at IS NOT NULL GROUP BY ALL
), candidates AS (
    SELECT DISTINCT day + CAST(unnest(range(1, 15)) AS INTEGER) AS calendar_date FROM days
), usual AS (
    SELECT calendar_date, median(n) AS usual_trips
    FROM candidates JOIN days ON day BETWEEN calendar_date - 14 AND calendar_date - 1
    GROUP BY calendar_date HAVING count(*) >= 7
)
SELECT calendar_date, coalesce(n, 0) AS trips, usual_trips,
    CASE WHEN n IS NULL THEN 'missing' WHEN n < usual_trips / 2 THEN 'low'
        WHEN n > usual_trips * 1.5 THEN 'high' ELSE 'normal' END AS verdict
FROM usual LEFT JOIN days ON day = calendar_date
