SELECT
    c.campaign_id,
    k.country,
    c.campaign_name,
    NOT regexp_matches(substr(c.campaign_name, length(k.country) + 1, 1), '[A-Za-z]') AS whole_word,
    count(m.entity_id) AS n_members,
    count(*) FILTER (p.country = k.country) AS n_in_country
FROM live_campaigns c
JOIN countries k ON starts_with(lower(c.campaign_name), lower(k.country))
LEFT JOIN members m USING (campaign_id)
LEFT JOIN entity_profiles p USING (entity_id)
GROUP BY ALL
