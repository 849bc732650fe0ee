WITH RECURSIVE untagged AS (
    SELECT entity_id FROM live_entities LEFT JOIN entity_profiles USING (entity_id)
    WHERE country IS NULL
),
settled(entity_id, country, hops) USING KEY (entity_id) AS (
    SELECT entity_id, country, 0 FROM entity_profiles WHERE country IS NOT NULL
    UNION ALL
    SELECT n.neighbour_id, max(s.country), max(s.hops) + 1
    FROM settled s
    JOIN neighbours n USING (entity_id)
    WHERE n.neighbour_id NOT IN (SELECT entity_id FROM recurring.settled)
    GROUP BY n.neighbour_id
)
SELECT entity_id, country, hops FROM untagged LEFT JOIN settled USING (entity_id)
