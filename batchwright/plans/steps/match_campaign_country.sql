SELECT entity_id, campaign_id, campaign_name, country
FROM members
JOIN countries ON starts_with(lower(campaign_name), lower(country))
