WITH all_rows AS (
    SELECT 'tags' AS table_name, * FROM tags
    UNION ALL BY NAME SELECT 'model_tags' AS table_name, * FROM model_tags
    UNION ALL BY NAME SELECT 'entities' AS table_name, * FROM entities
    UNION ALL BY NAME SELECT 'campaigns' AS table_name, * FROM campaigns
    UNION ALL BY NAME SELECT 'campaign_targets' AS table_name, * FROM campaign_targets
    UNION ALL BY NAME SELECT 'cases' AS table_name, * FROM cases
    UNION ALL BY NAME SELECT 'contacts' AS table_name, * FROM contacts
),
names AS (
    SELECT unnest([
        'tags', 'model_tags', 'entities', 'campaigns', 'campaign_targets', 'cases', 'contacts'
    ]) AS table_name
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS n_rows,
    coalesce(sum(copies) FILTER (deleted_at IS NULL), 0)::BIGINT AS n_live,
    count(copies) AS n_distinct,
    max(deleted_at) AS last_deleted_at
FROM names
LEFT JOIN (SELECT *, count(*) AS copies FROM all_rows GROUP BY ALL) USING (table_name)
GROUP BY ALL
