-- What reissued files do to each date of the trip table.
WITH newest AS (
    SELECT * EXCLUDE (loaded_at) FROM trip_reloads
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file)
), fates AS (
    SELECT started_at,
        CASE WHEN source_file IN (SELECT source_file FROM newest) THEN 'removed' ELSE 'kept' END
            AS fate
    FROM trips
    UNION ALL
    SELECT started_at, 'added' FROM newest
)
SELECT CAST(started_at AS DATE) AS started_at_date,
    count(*) FILTER (fate <> 'added') AS rows_before,
    count(*) FILTER (fate = 'removed') AS rows_removed,
    count(*) FILTER (fate = 'added') AS rows_added,
    count(*) FILTER (fate <> 'removed') AS rows_after,
    CASE WHEN rows_before = 0 THEN 'created' WHEN rows_after = 0 THEN 'dropped'
        WHEN rows_removed = 0 AND rows_added = 0 THEN 'untouched' ELSE 'rewritten' END AS outcome
FROM fates
GROUP BY started_at_date
