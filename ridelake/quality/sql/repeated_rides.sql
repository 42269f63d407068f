-- Ride ids with several rows, and the columns in which those disagree.
SELECT ride_id, count(*) AS n_rows,
    count(DISTINCT (
        rideable_type, started_at, ended_at, start_station_name, start_station_id,
        end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
    )) AS n_versions,
    count(DISTINCT source_file) AS n_files, min(source_file) AS first_file,
    concat_ws(',',
        CASE WHEN count(DISTINCT [rideable_type]) > 1 THEN 'rideable_type' END,
        CASE WHEN count(DISTINCT [started_at]) > 1 THEN 'started_at' END,
        CASE WHEN count(DISTINCT [ended_at]) > 1 THEN 'ended_at' END,
        CASE WHEN count(DISTINCT [start_station_name]) > 1 THEN 'start_station_name' END,
        CASE WHEN count(DISTINCT [start_station_id]) > 1 THEN 'start_station_id' END,
        CASE WHEN count(DISTINCT [end_station_name]) > 1 THEN 'end_station_name' END,
        CASE WHEN count(DISTINCT [end_station_id]) > 1 THEN 'end_station_id' END,
        CASE WHEN count(DISTINCT [start_lat]) > 1 THEN 'start_lat' END,
        CASE WHEN count(DISTINCT [start_lng]) > 1 THEN 'start_lng' END,
        CASE WHEN count(DISTINCT [end_lat]) > 1 THEN 'end_lat' END,
        CASE WHEN count(DISTINCT [end_lng]) > 1 THEN 'end_lng' END,
        CASE WHEN count(DISTINCT [member_casual]) > 1 THEN 'member_casual' END
    ) AS differing_columns
FROM trips
WHERE ride_id IS NOT NULL
GROUP BY ride_id
HAVING count(*) > 1
