WITH
received AS (
    SELECT case_id, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month_start
    FROM approvals
),
months AS (
    SELECT DISTINCT month_start, epoch_us(month_start + INTERVAL 1 MONTH) AS cutoff
    FROM received
    WHERE month_start IS NOT NULL
),
carried AS (
    SELECT month_start, model_type, model_id,
           max(name) FILTER (tag_category_id = 1) AS country,
           max(name) FILTER (tag_category_id = 2) AS batch,
           max(name) FILTER (starts_with(name, 'Batch')) AS label
    FROM months, model_tags l JOIN tags t ON t.id = l.tag_id
    WHERE (epoch_us(l.created_at) >= cutoff) IS NOT TRUE
      AND (epoch_us(least(l.deleted_at, t.deleted_at)) < cutoff) IS NOT TRUE
    GROUP BY ALL
),
labels_then AS (
    SELECT p.country, m.month_start, max([c.name, label])[2] AS batch_name
    FROM countries p
    JOIN campaigns c ON starts_with(lower(c.name), lower(p.country))
    JOIN campaign_targets t ON t.campaign_id = c.id
    JOIN entities e ON e.id = t.entity_id
    JOIN carried ON model_type = 'Entity' AND model_id = e.id AND label IS NOT NULL
    JOIN months m ON m.month_start = carried.month_start
    WHERE (epoch_us(e.created_at) >= cutoff) IS NOT TRUE
      AND (epoch_us(least(c.deleted_at, t.deleted_at, e.deleted_at)) < cutoff) IS NOT TRUE
    GROUP BY ALL
),
approved_then AS (
    SELECT month_start, cutoff, id, entity_id, deleted_at
    FROM received JOIN months USING (month_start) JOIN cases USING (case_id)
    WHERE (epoch_us(created_at) >= cutoff) IS NOT TRUE
),
cases_then AS (
    SELECT country, a.month_start, count(*) AS n
    FROM approved_then a
    JOIN carried ON carried.month_start = a.month_start AND model_type = 'Case' AND model_id = id
    WHERE (epoch_us(deleted_at) < cutoff) IS NOT TRUE
    GROUP BY ALL
),
contacts_then AS (
    SELECT parent.country, a.month_start, count(DISTINCT c.id) AS n
    FROM approved_then a
    JOIN contacts c ON c.parent_entity_id = a.entity_id
    JOIN carried parent ON parent.month_start = a.month_start
        AND parent.model_type = 'Entity' AND parent.model_id = a.entity_id
    LEFT JOIN carried own ON own.month_start = a.month_start
        AND own.model_type = 'Contact' AND own.model_id = c.id
    WHERE own.batch IS NULL
      AND (epoch_us(c.created_at) >= cutoff) IS NOT TRUE
      AND (epoch_us(c.deleted_at) < cutoff) IS NOT TRUE
    GROUP BY ALL
)
SELECT country, month_start, batch_name,
       try_cast(regexp_extract(batch_name, '[^0-9]([0-9]{1,18})$', 1) AS BIGINT) AS current_batch,
       coalesce(cases_then.n, 0) AS n_case_rows,
       coalesce(contacts_then.n, 0) AS n_contacts
FROM (SELECT country, month_start FROM countries, months)
LEFT JOIN labels_then USING (country, month_start)
LEFT JOIN cases_then USING (country, month_start)
LEFT JOIN contacts_then USING (country, month_start)
