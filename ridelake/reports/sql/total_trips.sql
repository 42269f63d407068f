-- Trips and different rides in the analysis period.
SELECT count(*) AS trips, count(DISTINCT ride_id) AS distinct_rides
FROM trips
WHERE started_at >= TIMESTAMP '2024-12-30' AND started_at < TIMESTAMP '2025-02-01'
