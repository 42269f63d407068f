-- Trips and ride time for every subset of the dashboard's four filters.
WITH staged AS (
    SELECT CAST(started_at AS DATE) AS started_at_date, rideable_type, member_casual,
        CASE WHEN ended_at >= started_at
            THEN date_diff('microsecond', started_at, ended_at) / 60e6 END AS ride_min,
        CASE WHEN ride_min < 10 THEN 'short' WHEN ride_min < 30 THEN 'medium'
            WHEN ride_min >= 30 THEN 'long' END AS duration_class
    FROM trips
)
SELECT
    concat(1 - grouping(started_at_date), 1 - grouping(rideable_type),
        1 - grouping(member_casual), 1 - grouping(duration_class)) AS grouped_by,
    started_at_date, rideable_type, member_casual, duration_class,
    count(*) AS trips, sum(ride_min) AS total_min, avg(ride_min) AS avg_min
FROM staged
GROUP BY CUBE (started_at_date, rideable_type, member_casual, duration_class)
HAVING count(*) > 0
