-- Text records as typed trips, in which markers and bad values are null.
WITH records AS (
    SELECT *,
        ['#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS markers,
        '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?' AS time_pattern,
        ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number_pattern
    FROM trip_records
), typed AS (
    SELECT source_file,
        CASE WHEN NOT list_contains(markers || [''], COLUMNS('_(id|type|name|casual)$'))
            THEN COLUMNS('_(id|type|name|casual)$') END,
        CASE WHEN regexp_full_match(COLUMNS('_at$'), time_pattern) AND COLUMNS('_at$') >= '0001'
            THEN TRY_CAST(COLUMNS('_at$') AS TIMESTAMP) END,
        CASE WHEN regexp_full_match(COLUMNS('_(lat|lng)$'), number_pattern)
                AND isfinite(TRY_CAST(COLUMNS('_(lat|lng)$') AS DOUBLE))
            THEN TRY_CAST(COLUMNS('_(lat|lng)$') AS DOUBLE) END
    FROM records
)
SELECT
    end_lat, end_lng, end_station_id, end_station_name, ended_at, member_casual, ride_id,
    rideable_type, source_file, start_lat, start_lng, start_station_id, start_station_name,
    started_at,
    CAST(started_at AS DATE) AS started_at_date
FROM typed
