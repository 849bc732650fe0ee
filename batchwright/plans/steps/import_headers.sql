WITH lines AS (
    SELECT id, list_value(*COLUMNS(* EXCLUDE (with_holds, id, country, batch, held))) AS cells
    FROM (SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM case_records WHERE NOT with_holds)
)
SELECT
    id,
    generate_subscripts(cells, 1)::INTEGER AS position,
    unnest([
        'entity.id',
        'case.id',
        'case.investigation_status',
        'entity.account_manager',
        'entity.account_managers',
        'entity.account_manager_phone',
        'entity.account_manager_email',
        'entity.tags',
        'entity.years_machines_approved_for_engagement',
        'case.years_machines_approved_for_engagement',
        'case.tags',
        'revenue_opportunity.recipient_type',
        'revenue_opportunity.status',
        'revenue_opportunity.invoice_item.0.product',
        'revenue_opportunity.invoice_item.0.term',
        'revenue_opportunity.invoice_item.0.quantity',
        'revenue_opportunity.ro_account_manager',
        'revenue_opportunity.effective_date',
        'entity.total_machines',
        'entity.actionable_machines',
        'entity.case_id'
    ]) AS header,
    unnest(cells) AS value
FROM lines
