SELECT
    entity_id,
    country,
    max(batch_name) AS batch_name,
    count(DISTINCT campaign_id) AS n_other_campaigns
FROM entity_profiles p
JOIN live_entities USING (entity_id)
JOIN countries USING (country)
JOIN entity_labels USING (entity_id)
LEFT JOIN members USING (entity_id)
WHERE NOT EXISTS (
    FROM members m
    WHERE m.entity_id = p.entity_id AND starts_with(lower(m.campaign_name), lower(p.country))
)
GROUP BY ALL
