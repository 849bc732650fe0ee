SELECT
    model_type,
    model_id,
    tag_id,
    min(created_at) FILTER (deleted_at IS NULL) AS created_at,
    min(synced_at) FILTER (deleted_at IS NULL) AS synced_at,
    count(*) - count(deleted_at) AS n_live,
    count(deleted_at) AS n_deleted
FROM model_tags
GROUP BY ALL
HAVING n_live > 0
