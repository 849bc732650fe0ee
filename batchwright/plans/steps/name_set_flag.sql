SELECT model_type, model_id, unq_reason FROM profiles WHERE unq_reason IS NOT NULL
