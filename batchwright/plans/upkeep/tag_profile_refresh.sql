WITH stored AS (
    SELECT
        model_type,
        model_id,
        max(if(tag_category_id = 1, name, NULL)) AS country,
        max(if(tag_category_id = 3, name, NULL)) AS region,
        max(if(tag_category_id = 2, name, NULL)) AS batch,
        max(if(name IN ('EDU', 'GOV'), name, NULL)) AS unq_reason,
        max(if(name = 'Investigation On-Hold', name, NULL)) AS investigation_on_hold,
        string_agg(if(tag_category_id = 4, name, NULL), ', ' ORDER BY tag_id) AS decision
    FROM (SELECT *, TIMESTAMPTZ '2024-10-01 00:00:00+00' AS cutoff FROM model_tags) l
    JOIN tags t ON t.id = l.tag_id
    WHERE model_type IN ('Entity', 'Case', 'Contact')
        AND synced_at < cutoff
        AND coalesce(l.deleted_at >= cutoff, true)
        AND coalesce(t.deleted_at >= cutoff, true)
    GROUP BY ALL
)
SELECT
    model_type,
    model_id,
    if(s.model_id IS NULL, 'insert', 'update') AS change_type,
    changed.* EXCLUDE (model_type, model_id)
FROM (FROM profiles EXCEPT FROM stored) changed
LEFT JOIN stored s USING (model_type, model_id)
UNION ALL BY NAME
SELECT model_type, model_id, 'delete' AS change_type
FROM stored
ANTI JOIN profiles USING (model_type, model_id)
