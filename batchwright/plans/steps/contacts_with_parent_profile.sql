SELECT entity_id, contact_id, country, region
FROM all_contacts
WHERE live AND coalesce(country, region) IS NOT NULL
