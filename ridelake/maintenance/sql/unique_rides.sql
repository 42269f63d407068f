-- Each ride's row with the latest end, and how many rows the ride had.
SELECT *, count(*) OVER (PARTITION BY ride_id) AS n_copies
FROM trips
WHERE ride_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ride_id ORDER BY
    ended_at DESC NULLS LAST, rideable_type DESC NULLS LAST, started_at DESC NULLS LAST,
    start_station_name DESC NULLS LAST, start_station_id DESC NULLS LAST,
    end_station_name DESC NULLS LAST, end_station_id DESC NULLS LAST, start_lat DESC NULLS LAST,
    start_lng DESC NULLS LAST, end_lat DESC NULLS LAST, end_lng DESC NULLS LAST,
    member_casual DESC NULLS LAST, source_file DESC NULLS LAST
) = 1
