-- The station ids that chains of shared names join.
WITH RECURSIVE shown AS (
    SELECT start_station_id AS id, start_station_name AS name FROM trips
    UNION
    SELECT end_station_id, end_station_name FROM trips
), reached(id, other) AS (
    SELECT id, id FROM shown WHERE id IS NOT NULL
    UNION
    SELECT reached.id, namesake.id
    FROM reached
    JOIN shown ON shown.id = reached.other
    JOIN shown AS namesake ON namesake.name = shown.name
), members AS (
    SELECT id, min(other) AS group_id FROM reached GROUP BY id
), sizes AS (
    SELECT group_id, count(DISTINCT id) AS group_ids, count(DISTINCT name) AS group_names
    FROM members JOIN shown USING (id) GROUP BY group_id
)
SELECT id AS station_id, group_id, group_ids, group_names FROM members JOIN sizes USING (group_id)
