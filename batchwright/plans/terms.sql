-- Terms that the plain SQL statement of every job may use. Written for clarity, not for speed.
WITH active AS (
    SELECT l.model_type, l.model_id, l.tag_id, l.created_at, t.name, t.tag_category_id AS category
    FROM model_tags l
    JOIN tags t ON t.id = l.tag_id
    WHERE l.deleted_at IS NULL AND t.deleted_at IS NULL
),
profiles AS (
    SELECT
        model_type,
        model_id,
        max(if(category = 1, name, NULL)) AS country,
        max(if(category = 3, name, NULL)) AS region,
        max(if(category = 2, name, NULL)) AS batch,
        max(if(name IN ('EDU', 'GOV'), name, NULL)) AS unq_reason,
        max(if(name = 'Investigation On-Hold', name, NULL)) AS investigation_on_hold,
        string_agg(if(category = 4, name, NULL), ', ' ORDER BY tag_id) AS decision
    FROM active
    WHERE model_type IN ('Entity', 'Case', 'Contact')
    GROUP BY ALL
),
live_entities AS (SELECT id AS entity_id FROM entities WHERE deleted_at IS NULL),
live_campaigns AS (
    SELECT id AS campaign_id, name AS campaign_name FROM campaigns WHERE deleted_at IS NULL
),
entity_profiles AS (
    SELECT model_id AS entity_id, country, region, batch FROM profiles WHERE model_type = 'Entity'
),
members AS (
    SELECT DISTINCT campaign_id, campaign_name, entity_id
    FROM campaign_targets
    JOIN live_campaigns USING (campaign_id)
    JOIN live_entities USING (entity_id)
    WHERE deleted_at IS NULL
),
entity_labels AS (
    SELECT
        model_id AS entity_id,
        name AS batch_name,
        TRY_CAST(regexp_extract(name, '[^0-9]([0-9]{1,18})$', 1) AS BIGINT) AS batch_number
    FROM active
    WHERE model_type = 'Entity' AND starts_with(name, 'Batch')
),
known_countries AS (
    SELECT country FROM countries
    UNION
    SELECT name FROM tags WHERE tag_category_id = 1 AND deleted_at IS NULL AND name IS NOT NULL
),
candidates AS (
    SELECT DISTINCT country, campaign_name, batch_name, batch_number
    FROM members
    JOIN entity_labels USING (entity_id)
    JOIN known_countries ON starts_with(lower(campaign_name), lower(country))
),
latest AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY country ORDER BY campaign_name DESC, batch_name DESC
    ) = 1
),
country_plan AS (
    SELECT
        countries.*,
        batch_name,
        batch_number AS current_batch,
        country_no IN (SELECT country_no FROM holds) AS held
    FROM countries
    JOIN latest USING (country)
),
all_cases AS (
    SELECT
        c.id,
        c.case_id,
        c.entity_id,
        p.* EXCLUDE (model_type, model_id),
        c.deleted_at IS NULL AS live,
        coalesce(c.case_id IN (SELECT case_id FROM approvals), false) AS approved,
        coalesce(p.country IN (SELECT country FROM countries), false) AS planned
    FROM cases c
    LEFT JOIN profiles p ON p.model_type = 'Case' AND p.model_id = c.id
),
exported_cases AS (SELECT * FROM all_cases WHERE live AND approved AND planned),
opportunities AS (
    SELECT
        c.*,
        a.machines_approved_for_engagement AS years,
        a.approved_machines_quantity AS quantity,
        a.all_time_machines AS total_machines,
        a.received_at
    FROM all_cases c
    JOIN approvals a USING (case_id)
    WHERE c.live
),
all_contacts AS (
    SELECT
        c.id AS contact_id,
        c.parent_entity_id AS entity_id,
        parent.country,
        parent.region,
        c.deleted_at IS NULL AS live,
        own.batch IS NOT NULL AS batched,
        coalesce(c.parent_entity_id IN (SELECT entity_id FROM all_cases WHERE approved), false)
            AS approved,
        coalesce(parent.country IN (SELECT country FROM countries), false) AS planned
    FROM contacts c
    LEFT JOIN entity_profiles parent ON parent.entity_id = c.parent_entity_id
    LEFT JOIN profiles own ON own.model_type = 'Contact' AND own.model_id = c.id
),
exported_contacts AS (
    SELECT * FROM all_contacts WHERE live AND approved AND planned AND NOT batched
),
-- The batch of each country when all move on, and when holds apply.
case_batches AS (
    SELECT *, false AS with_holds, current_batch + 1 AS batch FROM country_plan
    UNION ALL
    SELECT *, true, if(held, current_batch, current_batch + 1) FROM country_plan
),
case_records AS (
    SELECT
        with_holds,
        id,
        country,
        b.batch,
        held,
        entity_id,
        case_id,
        'Ready for Engagement' AS case_investigation_status,
        manager_name AS entity_account_manager,
        manager_email AS entity_account_managers,
        manager_phone AS entity_account_manager_phone,
        manager_email AS entity_account_manager_email,
        concat_ws(',', country, region, 'Batch ' || b.batch, 'Send Scheduled Emails')
            AS entity_tags,
        years AS entity_years_machines_approved_for_engagement,
        years AS case_years_machines_approved_for_engagement,
        'Client Approved,Batch ' || b.batch AS case_tags,
        'Client' AS revenue_opportunity_recipient_type,
        '01. Notification (System)' AS revenue_opportunity_status,
        'Product A' AS revenue_opportunity_invoice_item_0_product,
        3 AS revenue_opportunity_invoice_item_0_term,
        quantity AS revenue_opportunity_invoice_item_0_quantity,
        manager_name AS revenue_opportunity_ro_account_manager,
        '2025-01-15' AS revenue_opportunity_effective_date,
        total_machines AS entity_total_machines,
        quantity AS entity_actionable_machines,
        case_id AS entity_case_id
    FROM opportunities
    JOIN case_batches b USING (country)
),
contact_records AS (
    SELECT
        batched,
        country,
        current_batch AS batch,
        entity_id,
        contact_id,
        concat_ws(',', country, region, 'Batch ' || current_batch, 'Send Scheduled Emails')
            AS contact_tags
    FROM all_contacts
    JOIN country_plan USING (country)
    WHERE live AND approved
),
import_marks AS (
    SELECT model_id AS id, created_at FROM active
    WHERE model_type = 'Case' AND name = 'Client Approved'
),
waits AS (
    SELECT w.id, country, approved_at, min(m.created_at) AS launched_at
    FROM (
        SELECT id, country, min(received_at) AS approved_at
        FROM opportunities WHERE planned GROUP BY ALL
    ) w
    LEFT JOIN import_marks m ON m.id = w.id AND m.created_at >= approved_at
    GROUP BY ALL
),
family_members AS (
    SELECT DISTINCT entity_id, split_part(case_id, '#', 1) AS family
    FROM cases
    JOIN live_entities USING (entity_id)
    WHERE deleted_at IS NULL AND regexp_full_match(case_id, '[0-9]+#[0-9]')
),
neighbours AS (
    SELECT DISTINCT a.entity_id, b.entity_id AS neighbour_id
    FROM family_members a
    JOIN family_members b ON a.family = b.family AND a.entity_id <> b.entity_id
)
