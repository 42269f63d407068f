-- Median ride times of electric and classic bikes on routes that have both.
WITH rides AS (
    SELECT *, date_diff('microsecond', started_at, ended_at) / 60e6 AS duration_min
    FROM trips WHERE ended_at > started_at AND start_station_id <> end_station_id
)
SELECT start_station_id, end_station_id,
    count(*) FILTER (rideable_type = 'electric_bike') AS electric_trips,
    count(*) FILTER (rideable_type = 'classic_bike') AS classic_trips,
    median(duration_min) FILTER (rideable_type = 'electric_bike') AS electric_median_min,
    median(duration_min) FILTER (rideable_type = 'classic_bike') AS classic_median_min,
    electric_median_min / classic_median_min AS time_ratio
FROM rides
GROUP BY start_station_id, end_station_id
HAVING electric_trips > 0 AND classic_trips > 0
