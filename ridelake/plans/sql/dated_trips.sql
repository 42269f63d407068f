-- The trip table: every landed row, unchanged, with its start date.
SELECT *, CAST(started_at AS DATE) AS started_at_date FROM trips
