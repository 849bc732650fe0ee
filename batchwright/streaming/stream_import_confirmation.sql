SELECT o.id, received_at, case_id, min(m.created_at) AS confirmed_at
FROM opportunities o
LEFT JOIN import_marks m
    ON m.id = o.id
    AND epoch_us(m.created_at) - epoch_us(received_at) BETWEEN 0 AND 30 * 86400000000
GROUP BY ALL
