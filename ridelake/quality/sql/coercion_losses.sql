-- Per file and column, the values that typing keeps and the reasons it drops the others.
WITH cells AS (
    SELECT *,
        ['#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS markers,
        '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?' AS time_pattern,
        ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number_pattern
    FROM trip_records
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
), classified AS (
    SELECT source_file, column_name,
        CASE WHEN cell IS NULL THEN 'absent'
            WHEN cell = '' THEN 'empty'
            WHEN list_contains(markers, cell) THEN 'marker'
            WHEN column_name IN ('started_at', 'ended_at') AND NOT (
                regexp_full_match(cell, time_pattern) AND cell >= '0001'
                AND TRY_CAST(cell AS TIMESTAMP) IS NOT NULL) THEN 'unparsable'
            WHEN regexp_matches(column_name, '_(lat|lng)$') AND NOT (
                regexp_full_match(cell, number_pattern)
                AND coalesce(isfinite(TRY_CAST(cell AS DOUBLE)), false)) THEN 'unparsable'
            ELSE 'kept'
        END AS fate
    FROM cells
)
SELECT source_file, column_name, count(*) AS n_rows,
    count(*) FILTER (fate = 'absent') AS n_absent,
    count(*) FILTER (fate = 'empty') AS n_empty,
    count(*) FILTER (fate = 'marker') AS n_marker,
    count(*) FILTER (fate = 'unparsable') AS n_unparsable,
    count(*) FILTER (fate = 'kept') AS n_kept
FROM classified
GROUP BY ALL
