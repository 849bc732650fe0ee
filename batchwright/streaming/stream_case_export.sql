SELECT DISTINCT
    id,
    country,
    batch,
    entity_id,
    case_id,
    entity_tags,
    case_tags,
    entity_account_manager AS account_manager,
    case_years_machines_approved_for_engagement AS years,
    entity_actionable_machines AS quantity,
    entity_total_machines AS total_machines
FROM case_records
WHERE NOT with_holds
