-- The trips that start in the analysis period.
SELECT *, CAST(started_at AS DATE) AS started_at_date
FROM trips
WHERE started_at >= TIMESTAMP '2024-12-30' AND started_at < TIMESTAMP '2025-02-01'
