WITH tags_after AS (
    SELECT model_id AS entity_id, category, name FROM active WHERE model_type = 'Entity'
    UNION ALL
    SELECT entity_id, unnest([1, 3, 2]), unnest([country, region, 'Batch ' || (current_batch + 1)])
    FROM exported_cases
    JOIN country_plan USING (country)
),
parents AS (
    SELECT
        entity_id,
        max(if(category = 1, name, NULL)) AS country,
        max(if(category = 3, name, NULL)) AS region
    FROM tags_after
    GROUP BY ALL
),
batches_after AS (
    SELECT
        country,
        current_batch + 1 AS case_batch,
        regexp_extract(first(name ORDER BY campaign_name DESC, name DESC), '[0-9]+$')::BIGINT
            AS contact_batch
    FROM members
    JOIN tags_after USING (entity_id)
    JOIN country_plan ON starts_with(lower(campaign_name), lower(country))
    WHERE starts_with(name, 'Batch')
    GROUP BY ALL
)
SELECT
    b.*,
    entity_id,
    contact_id,
    concat_ws(',', p.country, p.region, 'Batch ' || contact_batch, 'Send Scheduled Emails')
        AS contact_tags
FROM all_contacts
JOIN parents p USING (entity_id)
JOIN batches_after b ON b.country = p.country
WHERE live AND approved AND NOT batched
