-- Departures of every start station on every day of the analysis period.
WITH calendar AS (
    SELECT start_station_id, DATE '2024-12-30' + CAST(unnest(range(33)) AS INTEGER) AS calendar_date
    FROM (SELECT DISTINCT start_station_id FROM trips WHERE start_station_id IS NOT NULL)
), departures AS (
    SELECT start_station_id, CAST(started_at AS DATE) AS day FROM trips
)
SELECT start_station_id, calendar_date,
    count(*) FILTER (day = calendar_date) AS trips,
    count(*) FILTER (day BETWEEN calendar_date - 6 AND calendar_date) AS trips_7d,
    CAST(calendar_date - max(day) FILTER (day <= calendar_date) AS INTEGER) AS idle_days
FROM calendar JOIN departures USING (start_station_id)
GROUP BY start_station_id, calendar_date
