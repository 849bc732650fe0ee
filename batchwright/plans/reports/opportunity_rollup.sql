SELECT
    CASE grouping(country, region) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'total' END
        AS level,
    country,
    region,
    count(*) AS n_opportunities,
    count(DISTINCT entity_id) AS n_entities,
    coalesce(sum(quantity), 0)::BIGINT AS actionable_machines,
    coalesce(sum(total_machines), 0)::BIGINT AS total_machines
FROM opportunities
WHERE planned
GROUP BY ROLLUP (country, region)
