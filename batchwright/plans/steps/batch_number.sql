SELECT entity_id, batch_name, batch_number FROM entity_labels
