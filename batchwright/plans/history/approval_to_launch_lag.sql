WITH lags AS (
    SELECT
        country,
        count(id) AS n_approved,
        count(launched_at) AS n_launched,
        list_sort(list((epoch_us(launched_at) - epoch_us(approved_at)) // 86400000000)) AS days
    FROM countries
    LEFT JOIN waits USING (country)
    GROUP BY ALL
)
SELECT
    country,
    n_approved,
    n_launched,
    days[(n_launched * 50 + 99) // 100] AS median_days,
    days[(n_launched * 90 + 99) // 100] AS p90_days,
    days[n_launched] AS max_days
FROM lags
