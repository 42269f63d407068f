-- The three busiest start stations of each day and rider type.
SELECT CAST(started_at AS DATE) AS started_at_date, member_casual,
    CAST(row_number() OVER (
        PARTITION BY started_at_date, member_casual ORDER BY count(*) DESC, start_station_id
    ) AS INTEGER) AS station_rank,
    start_station_id, count(*) AS trips,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY started_at_date, member_casual) AS pct
FROM trips
WHERE started_at IS NOT NULL AND start_station_id IS NOT NULL
GROUP BY started_at_date, member_casual, start_station_id
QUALIFY station_rank <= 3
