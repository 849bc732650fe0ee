SELECT
    id,
    entity_id,
    years AS entity_years_machines_approved_for_engagement,
    years AS case_years_machines_approved_for_engagement,
    quantity AS revenue_opportunity_invoice_item_0_quantity,
    total_machines AS entity_total_machines,
    quantity AS entity_actionable_machines,
    case_id AS entity_case_id
FROM opportunities
WHERE planned
