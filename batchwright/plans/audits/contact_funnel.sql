SELECT
    country,
    planned,
    count(*) AS n_contacts,
    count(*) FILTER (live) AS n_live,
    count(*) FILTER (live AND approved) AS n_approved,
    count(*) FILTER (live AND approved AND NOT batched) AS n_unbatched
FROM all_contacts
GROUP BY ALL
