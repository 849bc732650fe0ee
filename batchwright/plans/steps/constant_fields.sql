SELECT
    id,
    case_id,
    entity_id,
    'Ready for Engagement' AS case_investigation_status,
    'Client' AS revenue_opportunity_recipient_type,
    '01. Notification (System)' AS revenue_opportunity_status,
    'Product A' AS revenue_opportunity_invoice_item_0_product,
    3 AS revenue_opportunity_invoice_item_0_term,
    '2025-01-15' AS revenue_opportunity_effective_date
FROM exported_cases
