-- Trip starts per map cell at three zoom levels.
SELECT cells_per_degree,
    CAST(floor(start_lat * cells_per_degree) AS BIGINT) AS lat_cell,
    CAST(floor(start_lng * cells_per_degree) AS BIGINT) AS lng_cell,
    count(*) AS trips,
    count(*) FILTER (rideable_type = 'electric_bike') AS electric_trips,
    count(*) FILTER (member_casual = 'casual') AS casual_trips,
    count(*) FILTER (start_station_id IS NULL) AS undocked_trips
FROM (SELECT *, unnest([16, 64, 256]) AS cells_per_degree FROM trips)
WHERE abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND (start_lat <> 0 OR start_lng <> 0)
GROUP BY ALL
