WITH RECURSIVE reachable(entity_id, other_id) AS (
    SELECT entity_id, entity_id FROM live_entities
    UNION
    SELECT r.entity_id, n.neighbour_id
    FROM reachable r
    JOIN neighbours n ON n.entity_id = r.other_id
)
SELECT entity_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
