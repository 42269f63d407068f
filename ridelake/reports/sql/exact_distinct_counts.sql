-- The true numbers of different rides and routes, which the daily sketches estimate.
SELECT period_kind, period_start, count(*) AS trips, count(DISTINCT ride_id) AS rides,
    count(DISTINCT (start_station_id, end_station_id))
        FILTER (start_station_id IS NOT NULL AND end_station_id IS NOT NULL) AS routes
FROM (
    SELECT *, unnest(['day', 'month', 'all']) AS period_kind,
        unnest([started_at, date_trunc('month', started_at), NULL])::DATE AS period_start
    FROM trips
    WHERE started_at IS NOT NULL
)
GROUP BY ALL
