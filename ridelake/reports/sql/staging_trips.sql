-- Every trip with its date, duration, duration class, distance and speed.
WITH measured AS (
    SELECT *,
        date_diff('microsecond', started_at, ended_at) / 60e6 AS duration_min,
        CASE WHEN abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND (start_lat <> 0 OR start_lng <> 0)
            AND abs(end_lat) <= 90 AND abs(end_lng) <= 180 AND (end_lat <> 0 OR end_lng <> 0)
        THEN 2 * 6371.0088 * asin(sqrt(least(1,
            pow(sin(radians(end_lat - start_lat) / 2), 2)
            + cos(radians(start_lat)) * cos(radians(end_lat))
            * pow(sin(radians(end_lng - start_lng) / 2), 2))))
        END AS distance_km
    FROM trips
)
SELECT ride_id, rideable_type, member_casual, start_station_id, start_station_name, end_station_id,
    started_at, CAST(started_at AS DATE) AS started_at_date, duration_min,
    CASE WHEN duration_min < 0 THEN NULL WHEN duration_min < 10 THEN 'short'
        WHEN duration_min < 30 THEN 'medium' WHEN duration_min >= 30 THEN 'long'
    END AS duration_class,
    distance_km,
    CASE WHEN duration_min > 0 THEN 60 * distance_km / duration_min END AS speed_kmh
FROM measured
