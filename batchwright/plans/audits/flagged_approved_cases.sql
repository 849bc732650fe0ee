SELECT
    id,
    case_id,
    entity_id,
    country,
    unq_reason,
    investigation_on_hold IS NOT NULL AS on_hold,
    batch AS earlier_batch
FROM exported_cases
WHERE unq_reason IS NOT NULL OR on_hold OR batch IS NOT NULL
