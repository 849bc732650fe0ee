SELECT campaign_name, max(batch_name) AS highest_batch_name, count(DISTINCT entity_id) AS n_entities
FROM members
JOIN entity_labels USING (entity_id)
GROUP BY ALL
