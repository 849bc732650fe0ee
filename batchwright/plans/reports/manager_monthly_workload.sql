SELECT
    *,
    (sum(machines) OVER (PARTITION BY country ORDER BY month_start))::BIGINT AS machines_to_date
FROM (
    SELECT
        country,
        date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month_start,
        manager_name,
        manager_email,
        count(*) AS n_opportunities,
        count(DISTINCT id) AS n_cases,
        coalesce(sum(quantity), 0)::BIGINT AS machines
    FROM opportunities
    LEFT JOIN countries USING (country)
    GROUP BY ALL
)
