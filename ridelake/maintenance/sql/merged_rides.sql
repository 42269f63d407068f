-- Each ride's row from the latest load, and whether loads inserted or updated it.
SELECT *,
    CASE count(loaded_at) OVER (PARTITION BY ride_id)
        WHEN 0 THEN 'kept'
        WHEN count(*) OVER (PARTITION BY ride_id) THEN 'inserted'
        ELSE 'updated'
    END AS origin
FROM (SELECT * FROM trips UNION ALL BY NAME SELECT * FROM trip_reloads)
WHERE ride_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ride_id ORDER BY
    loaded_at DESC NULLS LAST, ended_at DESC NULLS LAST, rideable_type DESC NULLS LAST,
    started_at DESC NULLS LAST, start_station_name DESC NULLS LAST,
    start_station_id DESC NULLS LAST, end_station_name DESC NULLS LAST,
    end_station_id DESC NULLS LAST, start_lat DESC NULLS LAST, start_lng DESC NULLS LAST,
    end_lat DESC NULLS LAST, end_lng DESC NULLS LAST, member_casual DESC NULLS LAST,
    source_file DESC NULLS LAST
) = 1
