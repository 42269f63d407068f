-- The split of trips into short, medium and long rides.
SELECT
    CASE WHEN ended_at < started_at + INTERVAL 10 MINUTE THEN 'short'
        WHEN ended_at < started_at + INTERVAL 30 MINUTE THEN 'medium' ELSE 'long'
    END AS duration_class,
    count(*) AS trips,
    100 * count(*) / sum(count(*)) OVER () AS pct
FROM trips
WHERE ended_at >= started_at
GROUP BY duration_class
