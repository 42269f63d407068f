-- Trips per week and rider type, against the calendar week before.
WITH weeks AS (
    SELECT CAST(date_trunc('week', started_at) AS DATE) AS week_start, member_casual,
        count(*) AS trips, count(DISTINCT start_station_id) AS active_stations,
        100 * count(*) FILTER (rideable_type = 'electric_bike') / count(*) AS electric_pct
    FROM trips WHERE started_at IS NOT NULL GROUP BY ALL
)
SELECT weeks.*, coalesce(earlier.trips, 0) AS previous_trips,
    100 * (weeks.trips - earlier.trips) / earlier.trips AS growth_pct
FROM weeks
LEFT JOIN weeks AS earlier
    ON earlier.week_start = weeks.week_start - 7
    AND earlier.member_casual IS NOT DISTINCT FROM weeks.member_casual
