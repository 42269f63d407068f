-- The most rides of a bike type under way at any of a day's start times.
WITH events AS (
    SELECT rideable_type, unnest([started_at, ended_at]) AS instant, unnest([1, -1]) AS step
    FROM trips WHERE ended_at > started_at
), starts AS (
    SELECT *, sum(step) OVER (PARTITION BY rideable_type ORDER BY instant) AS under_way
    FROM events QUALIFY step = 1
)
SELECT CAST(instant AS DATE) AS started_at_date, rideable_type, count(*) AS trips,
    CAST(max(under_way) AS BIGINT) AS peak_rides,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM starts
GROUP BY ALL
