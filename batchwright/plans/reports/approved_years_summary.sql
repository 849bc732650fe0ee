WITH calendar AS (SELECT range::INTEGER AS year FROM range(2000, 2100)),
mentions AS (
    SELECT DISTINCT years, year
    FROM opportunities
    JOIN calendar ON list_contains(regexp_extract_all(years, '[0-9]+'), year::VARCHAR)
),
named AS (
    SELECT years, year FROM mentions
    UNION
    SELECT a.years, c.year
    FROM mentions a
    JOIN mentions b USING (years)
    JOIN calendar c ON c.year > a.year AND c.year < b.year
    WHERE regexp_matches(a.years, '(^|[^0-9])' || a.year || '-' || b.year || '($|[^0-9])')
)
SELECT
    country,
    year AS approved_year,
    count(*) AS n_opportunities,
    coalesce(sum(quantity), 0)::BIGINT AS machines
FROM opportunities
LEFT JOIN named USING (years)
WHERE planned
GROUP BY ALL
