-- The twenty most ridden routes per rider type, with the opposite direction.
WITH routes AS (
    SELECT member_casual, start_station_id, end_station_id, count(*) AS trips,
        avg(date_diff('microsecond', started_at, ended_at) / 60e6)
            FILTER (ended_at > started_at) AS avg_min
    FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
)
SELECT routes.member_casual,
    CAST(row_number() OVER (
        PARTITION BY routes.member_casual
        ORDER BY routes.trips DESC, routes.start_station_id, routes.end_station_id
    ) AS INTEGER) AS route_rank,
    routes.start_station_id, routes.end_station_id, routes.trips, routes.avg_min,
    coalesce(back.trips, 0) AS reverse_trips
FROM routes
LEFT JOIN routes AS back
    ON back.member_casual IS NOT DISTINCT FROM routes.member_casual
    AND back.start_station_id = routes.end_station_id
    AND back.end_station_id = routes.start_station_id
QUALIFY route_rank <= 20
