-- Rides that took over twice, or under half of, their route's median.
WITH rides AS (
    SELECT *, date_diff('microsecond', started_at, ended_at) AS micros
    FROM trips
    WHERE ended_at > started_at AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
), compared AS (
    SELECT *, count(*) OVER route AS route_trips, median(micros) OVER route AS usual
    FROM rides WINDOW route AS (PARTITION BY start_station_id, end_station_id)
)
SELECT ride_id, started_at, start_station_id, end_station_id, micros / 60e6 AS duration_min,
    route_trips, usual / 60e6 AS route_median_min,
    CASE WHEN micros > usual THEN 'slow' ELSE 'fast' END AS outlier_kind
FROM compared
WHERE route_trips >= 3 AND (micros > usual * 2 OR micros < usual / 2)
