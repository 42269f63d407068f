-- Every different trip of the first load and all later ones.
SELECT * EXCLUDE (source_file) FROM trips
UNION
SELECT * EXCLUDE (source_file, loaded_at) FROM trip_reloads
