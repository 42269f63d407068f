-- Each station id with the most used spelling of the same number.
WITH ids AS (
    SELECT station_id, count(*) AS uses,
        CASE WHEN regexp_full_match(station_id, '[0-9]+(\.[0-9]+)?')
            THEN [ltrim(split_part(station_id, '.', 1), '0'),
                rtrim(split_part(station_id, '.', 2), '0')]
            ELSE [station_id]
        END AS family
    FROM (SELECT unnest([start_station_id, end_station_id]) AS station_id FROM trips)
    WHERE station_id IS NOT NULL GROUP BY station_id
)
SELECT station_id,
    first(station_id) OVER (PARTITION BY family ORDER BY uses DESC, station_id) AS repaired_id,
    uses, CAST(sum(uses) OVER (PARTITION BY family) AS BIGINT) AS family_uses
FROM ids
