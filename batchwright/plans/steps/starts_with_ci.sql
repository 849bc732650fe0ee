SELECT
    entity_id,
    campaign_id,
    campaign_name,
    country,
    starts_with(lower(campaign_name), lower(country)) AS is_match
FROM members
JOIN entity_profiles USING (entity_id)
WHERE country IS NOT NULL
