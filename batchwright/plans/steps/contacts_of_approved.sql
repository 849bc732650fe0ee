SELECT entity_id, contact_id FROM all_contacts WHERE live AND approved
