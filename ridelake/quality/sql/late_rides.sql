-- Rides that only came with later loads, by the dates of their start and arrival.
WITH late AS (
    SELECT * FROM trip_reloads ANTI JOIN trips USING (ride_id)
    WHERE ride_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY loaded_at, started_at NULLS LAST) = 1
)
SELECT CAST(started_at AS DATE) AS started_at_date, CAST(loaded_at AS DATE) AS load_date,
    count(*) AS late_rides, CAST(load_date - started_at_date AS INTEGER) AS days_late
FROM late
GROUP BY started_at_date, load_date
