WITH rules AS (
    SELECT *, unnest(['last_campaign', 'highest_batch']) AS pick
    FROM (SELECT country, unnest(['text', 'numeric']) AS batch_order FROM countries)
)
SELECT country, batch_order, pick, batch_name, batch_number
FROM rules
LEFT JOIN candidates USING (country)
QUALIFY row_number() OVER (
    PARTITION BY country, batch_order, pick
    ORDER BY
        if(pick = 'last_campaign', campaign_name, '') DESC,
        if(batch_order = 'numeric', batch_number, 0) DESC NULLS LAST,
        batch_name DESC
) = 1
