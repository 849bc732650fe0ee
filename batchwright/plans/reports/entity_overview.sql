SELECT
    entity_id,
    country,
    region,
    batch,
    (SELECT count(*) FROM all_cases x WHERE x.entity_id = e.entity_id AND live) AS n_cases,
    (SELECT count(DISTINCT id) FROM opportunities x WHERE x.entity_id = e.entity_id)
        AS n_approved_cases,
    (SELECT coalesce(sum(quantity), 0) FROM opportunities x WHERE x.entity_id = e.entity_id)::BIGINT
        AS approved_machines,
    (SELECT count(*) FROM all_contacts x WHERE x.entity_id = e.entity_id AND live) AS n_contacts,
    (SELECT count(*) FROM all_contacts x WHERE x.entity_id = e.entity_id AND live AND NOT batched)
        AS n_unbatched_contacts,
    (SELECT count(*) FROM members x WHERE x.entity_id = e.entity_id) AS n_campaigns
FROM live_entities e
LEFT JOIN entity_profiles USING (entity_id)
