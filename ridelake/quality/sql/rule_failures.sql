-- Per file and quality rule, the trips that fail it.
WITH checked AS (
    SELECT source_file,
        ride_id IS NULL AS missing_ride_id,
        count(ride_id) OVER (PARTITION BY ride_id) > 1 AS repeated_ride_id,
        started_at IS NULL OR ended_at IS NULL AS missing_time,
        ended_at <= started_at OR ended_at > started_at + INTERVAL 24 HOUR AS bad_duration,
        start_station_id IS NULL OR end_station_id IS NULL AS missing_station,
        (abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND (start_lat <> 0 OR start_lng <> 0)
            AND abs(end_lat) <= 90 AND abs(end_lng) <= 180 AND (end_lat <> 0 OR end_lng <> 0)
        ) IS NOT TRUE AS bad_position,
        (rideable_type IN ('electric_bike', 'classic_bike')) IS NOT TRUE AS unknown_bike_type,
        (member_casual IN ('member', 'casual')) IS NOT TRUE AS unknown_rider_type
    FROM trips
), with_any AS (
    SELECT *, list_bool_or(list_value(*COLUMNS(* EXCLUDE (source_file)))) AS "any" FROM checked
)
SELECT source_file, rule_name, count(*) AS n_rows, count(*) FILTER (fails) AS n_failed
FROM with_any UNPIVOT INCLUDE NULLS (fails FOR rule_name IN (COLUMNS(* EXCLUDE (source_file))))
GROUP BY ALL
