WITH RECURSIVE items AS (
    SELECT DISTINCT c.id, tag_id
    FROM cases c
    JOIN active ON model_type = 'Case' AND model_id = c.id
    WHERE c.deleted_at IS NULL
),
baskets AS (SELECT count(DISTINCT id) FROM items),
contained(id, tag_set, last_tag) AS (
    SELECT id, [tag_id], tag_id FROM items
    UNION ALL
    SELECT c.id, list_append(c.tag_set, i.tag_id) AS grown, i.tag_id
    FROM contained c
    JOIN items i ON i.id = c.id AND i.tag_id > c.last_tag
    QUALIFY count(*) OVER (PARTITION BY grown) * 100 >= (FROM baskets)
)
SELECT
    array_to_string(tag_set, ',') AS tag_ids,
    len(tag_set)::INTEGER AS n_tags,
    count(*) AS n_cases,
    count(*) / (FROM baskets) AS support
FROM contained
WHERE len(tag_set) > 1
GROUP BY tag_set
