WITH facts AS (
    SELECT
        campaign_id,
        entity_id,
        EXISTS (FROM opportunities o WHERE o.entity_id = m.entity_id) AS approved,
        batch IS NOT NULL AS batched,
        (SELECT count(*) FROM contacts WHERE parent_entity_id = m.entity_id AND deleted_at IS NULL)
            AS live_contacts
    FROM members m
    LEFT JOIN entity_profiles USING (entity_id)
)
SELECT
    campaign_id,
    campaign_name,
    count(entity_id) AS n_members,
    count(*) FILTER (approved) AS n_approved,
    count(*) FILTER (batched) AS n_batched,
    count(*) FILTER (approved AND NOT batched) AS n_waiting,
    coalesce(sum(live_contacts), 0)::BIGINT AS n_contacts,
    n_batched / nullif(n_members, 0) AS batched_share
FROM live_campaigns
LEFT JOIN facts USING (campaign_id)
GROUP BY campaign_id, campaign_name
