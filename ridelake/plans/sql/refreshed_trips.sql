-- The trip table after each reissued file's newest version has replaced its namesake.
WITH newest AS (
    SELECT * EXCLUDE (loaded_at) FROM trip_reloads
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file)
), landed AS (
    SELECT * FROM trips ANTI JOIN newest USING (source_file)
    UNION ALL
    SELECT * FROM newest
)
SELECT *, CAST(started_at AS DATE) AS started_at_date FROM landed
