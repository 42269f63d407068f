-- The ten pairs of station id and name with the most starts.
SELECT
    CAST(row_number() OVER (
        ORDER BY count(*) DESC, start_station_id NULLS LAST, start_station_name
    ) AS INTEGER) AS station_rank,
    start_station_id, start_station_name, count(*) AS trips
FROM trips
WHERE start_station_name IS NOT NULL
GROUP BY start_station_id, start_station_name
QUALIFY station_rank <= 10
