-- Duration, distance and speed per bike type.
WITH measured AS (
    SELECT rideable_type,
        date_diff('microsecond', started_at, ended_at) / 60e6 AS duration_min,
        CASE WHEN abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND (start_lat <> 0 OR start_lng <> 0)
            AND abs(end_lat) <= 90 AND abs(end_lng) <= 180 AND (end_lat <> 0 OR end_lng <> 0)
        THEN 2 * 6371.0088 * asin(sqrt(least(1,
            pow(sin(radians(end_lat - start_lat) / 2), 2)
            + cos(radians(start_lat)) * cos(radians(end_lat))
            * pow(sin(radians(end_lng - start_lng) / 2), 2))))
        END AS km
    FROM trips
)
SELECT rideable_type, count(*) AS trips,
    avg(duration_min) AS avg_min, median(duration_min) AS median_min,
    count(km) AS measured_trips, avg(km) AS avg_km,
    60 * sum(km) / sum(duration_min) FILTER (km IS NOT NULL) AS kmh
FROM measured
WHERE duration_min > 0
GROUP BY rideable_type
