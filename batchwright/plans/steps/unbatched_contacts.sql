SELECT contact_id, entity_id FROM all_contacts WHERE live AND NOT batched
