-- The routes that carry at least a thousandth of the trips that have a route.
SELECT start_station_id, end_station_id, count(*) AS estimated_trips,
    CAST(sum(count(*)) OVER () AS BIGINT) AS routed_trips
FROM trips
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY start_station_id, end_station_id
QUALIFY estimated_trips * 1000 >= routed_trips
