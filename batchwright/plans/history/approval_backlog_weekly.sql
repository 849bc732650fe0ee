WITH dated AS (
    SELECT
        country,
        date_trunc('week', make_timestamp(epoch_us(approved_at))) AS approved_in,
        date_trunc('week', make_timestamp(epoch_us(launched_at))) AS launched_in
    FROM waits
),
mondays AS (
    SELECT
        generate_series(min(approved_in), max(greatest(approved_in, launched_in)), INTERVAL 7 DAY)
    FROM dated
)
SELECT
    country,
    monday::DATE AS week_start,
    count(*) FILTER (approved_in = monday) AS n_approved,
    count(*) FILTER (launched_in = monday) AS n_launched,
    count(*) FILTER (approved_in <= monday AND coalesce(launched_in > monday, true)) AS backlog
FROM (SELECT country, unnest((FROM mondays)) AS monday FROM countries)
LEFT JOIN dated USING (country)
GROUP BY ALL
