-- Each start station's sorted durations, among which its estimated percentiles are placed.
SELECT start_station_id,
    list_sort(list(date_diff('microsecond', started_at, ended_at) / 60e6)) AS minutes
FROM trips
WHERE start_station_id IS NOT NULL AND ended_at >= started_at
GROUP BY ALL
