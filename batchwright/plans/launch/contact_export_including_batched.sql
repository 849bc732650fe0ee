SELECT * EXCLUDE (batched) FROM contact_records
