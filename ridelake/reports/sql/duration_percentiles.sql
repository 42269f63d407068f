-- Exact percentiles of ride duration per bike type and rider type.
SELECT rideable_type, member_casual, count(*) AS trips,
    quantile_cont(duration_min, 0.25) AS p25_min,
    quantile_cont(duration_min, 0.5) AS p50_min,
    quantile_cont(duration_min, 0.75) AS p75_min,
    quantile_cont(duration_min, 0.9) AS p90_min,
    quantile_cont(duration_min, 0.99) AS p99_min,
    max(duration_min) AS max_min
FROM (SELECT *, date_diff('microsecond', started_at, ended_at) / 60e6 AS duration_min FROM trips)
WHERE duration_min >= 0
GROUP BY rideable_type, member_casual
