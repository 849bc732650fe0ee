SELECT contact_id, contact_tags FROM contact_records WHERE NOT batched
