-- Each version of a reissued file against the version before it.
WITH issued AS (
    SELECT * FROM trips UNION ALL BY NAME SELECT * FROM trip_reloads
), rides AS (
    SELECT source_file, loaded_at, ride_id, count(*) AS n,
        list_sort(list(DISTINCT (
            rideable_type, started_at, ended_at, start_station_name, start_station_id,
            end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng,
            member_casual
        ))) AS variants
    FROM issued GROUP BY ALL
), versions AS (
    SELECT *, lag(loaded_at) OVER (PARTITION BY source_file ORDER BY loaded_at) AS previous_at
    FROM (SELECT DISTINCT source_file, loaded_at FROM trip_reloads)
), sides AS (
    SELECT source_file, versions.loaded_at, ride_id, n, variants,
        rides.loaded_at IS NOT DISTINCT FROM versions.loaded_at AS is_new
    FROM versions JOIN rides USING (source_file)
    WHERE is_new OR rides.loaded_at IS NOT DISTINCT FROM previous_at
), compared AS (
    SELECT source_file, loaded_at, ride_id,
        first(n) FILTER (is_new) AS n_new, first(n) FILTER (NOT is_new) AS n_old,
        first(variants) FILTER (is_new) AS new_rows,
        first(variants) FILTER (NOT is_new) AS old_rows
    FROM sides GROUP BY ALL
)
SELECT source_file, loaded_at,
    CAST(sum(n_new) AS BIGINT) AS n_rows,
    CAST(coalesce(sum(n_old), 0) AS BIGINT) AS previous_rows,
    count(ride_id) FILTER (n_old IS NULL) AS n_added,
    count(ride_id) FILTER (n_new IS NULL) AS n_withdrawn,
    count(ride_id) FILTER (n_new + n_old > 0 AND new_rows IS DISTINCT FROM old_rows) AS n_changed,
    count(ride_id) FILTER (new_rows IS NOT DISTINCT FROM old_rows) AS n_unchanged
FROM compared
GROUP BY ALL
