SELECT * EXCLUDE (batched) FROM contact_records WHERE NOT batched
