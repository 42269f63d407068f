-- Arrivals minus departures per station and day, with the running balance.
WITH events AS (
    SELECT start_station_id AS station_id, started_at AS seen_at, true AS is_start FROM trips
    UNION ALL
    SELECT end_station_id, ended_at, false FROM trips
), days AS (
    SELECT station_id, CAST(seen_at AS DATE) AS flow_date,
        count(*) FILTER (is_start) AS departures, count(*) FILTER (NOT is_start) AS arrivals,
        arrivals - departures AS net_flow
    FROM events WHERE station_id IS NOT NULL AND seen_at IS NOT NULL GROUP BY station_id, flow_date
)
SELECT *,
    CAST(sum(net_flow) OVER (PARTITION BY station_id ORDER BY flow_date) AS BIGINT) AS running_net
FROM days
