-- Rides that began away from a dock, each with the nearest station within 250 metres.
WITH starts AS (
    SELECT * FROM trips
    WHERE abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND (start_lat <> 0 OR start_lng <> 0)
), stations AS (
    SELECT start_station_id AS id, median(start_lat) AS lat, median(start_lng) AS lng
    FROM starts WHERE start_station_id IS NOT NULL GROUP BY ALL
), near AS (
    SELECT start_lat, start_lng, id,
        2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(lat - start_lat) / 2), 2)
            + cos(radians(start_lat)) * cos(radians(lat))
            * pow(sin(radians(lng - start_lng) / 2), 2)))) AS metres
    FROM (SELECT DISTINCT start_lat, start_lng FROM starts WHERE start_station_id IS NULL)
    JOIN stations ON lat BETWEEN start_lat - 0.003 AND start_lat + 0.003
    WHERE metres <= 250
    QUALIFY metres <= min(metres) OVER (PARTITION BY start_lat, start_lng) + 0.001
), nearest AS (
    SELECT start_lat, start_lng, min(id) AS nearest_station_id, arg_min(metres, id) AS distance_m
    FROM near GROUP BY ALL
)
SELECT ride_id, started_at, start_lat, start_lng, nearest_station_id, distance_m
FROM starts LEFT JOIN nearest USING (start_lat, start_lng)
WHERE start_station_id IS NULL
