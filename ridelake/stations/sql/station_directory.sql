-- Each station's usual name, median position, time in use and traffic.
WITH sightings AS (
    SELECT start_station_id AS station_id, start_station_name AS name, start_lat AS lat,
        start_lng AS lng, started_at AS seen_at, true AS is_start
    FROM trips
    UNION ALL
    SELECT end_station_id, end_station_name, end_lat, end_lng, ended_at, false FROM trips
), marked AS (
    SELECT *, count(name) OVER (PARTITION BY station_id, name) AS name_uses,
        abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0) AS is_valid
    FROM sightings WHERE station_id IS NOT NULL
)
SELECT station_id, first(name ORDER BY name_uses DESC, name) AS station_name,
    count(DISTINCT name) AS n_names,
    median(lat) FILTER (is_valid) AS lat, median(lng) FILTER (is_valid) AS lng,
    min(seen_at) AS first_seen, max(seen_at) AS last_seen,
    count(*) FILTER (is_start) AS departures, count(*) FILTER (NOT is_start) AS arrivals
FROM marked
GROUP BY station_id
