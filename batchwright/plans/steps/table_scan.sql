SELECT model_type, model_id, tag_id, deleted_at, created_at, synced_at FROM model_tags
