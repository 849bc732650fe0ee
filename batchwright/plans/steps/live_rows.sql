SELECT * FROM model_tags WHERE deleted_at IS NULL
