SELECT entity_id, campaign_id, campaign_name, batch_name, count(*) AS n_links
FROM members
JOIN entity_labels USING (entity_id)
GROUP BY ALL
