WITH valid AS (
    SELECT * FROM model_tags WHERE created_at < coalesce(deleted_at, 'infinity')
),
changes AS (
    SELECT model_type, model_id, tag_id, moment, sum(step) AS net, count_if(step = 1) AS opened
    FROM (
        SELECT *, created_at AS moment, 1 AS step FROM valid
        UNION ALL
        SELECT *, deleted_at, -1 FROM valid
    )
    GROUP BY ALL
),
levels AS (
    SELECT
        *,
        sum(net) OVER (PARTITION BY model_type, model_id, tag_id ORDER BY moment NULLS LAST)
            AS open_links
    FROM changes
),
periods AS (
    SELECT
        *,
        count_if(open_links = net)
            OVER (PARTITION BY model_type, model_id, tag_id ORDER BY moment NULLS LAST) AS period
    FROM levels
)
SELECT
    model_type,
    model_id,
    tag_id,
    min(moment) AS valid_from,
    max(moment) FILTER (open_links = 0) AS valid_to,
    sum(opened)::BIGINT AS n_links
FROM periods
GROUP BY model_type, model_id, tag_id, period
