WITH sized AS (SELECT *, count(*) OVER (PARTITION BY campaign_id) AS size FROM members)
SELECT
    a.campaign_id AS campaign_a,
    b.campaign_id AS campaign_b,
    a.size AS n_a,
    b.size AS n_b,
    count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a
JOIN sized b ON a.entity_id = b.entity_id AND a.campaign_id < b.campaign_id
GROUP BY campaign_a, campaign_b, a.size, b.size
