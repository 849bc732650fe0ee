SELECT
    make_timestamp(epoch_us(created_at))::DATE AS activity_date,
    model_type,
    tag_category_id,
    count(*) AS n_links,
    count(l.deleted_at) AS n_removed,
    count(*) FILTER (epoch_us(synced_at) - epoch_us(created_at) > 86400000000) AS n_late
FROM model_tags l
LEFT JOIN tags ON id = tag_id
WHERE created_at IS NOT NULL
GROUP BY ALL
