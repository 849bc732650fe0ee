SELECT
    *,
    (row_number() OVER in_order)::INTEGER AS nth,
    lag(batch_name) OVER in_order AS previous_batch,
    (epoch_us(entered_at) - epoch_us(lag(entered_at) OVER in_order)) // 86400000000 AS gap_days
FROM (
    SELECT entity_id, name AS batch_name, min(created_at) AS entered_at
    FROM active
    JOIN live_entities ON model_type = 'Entity' AND entity_id = model_id
    WHERE category = 2 AND name IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY entity_id ORDER BY entered_at, batch_name)
QUALIFY nth > 1
