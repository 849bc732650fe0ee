SELECT model_type, model_id, investigation_on_hold
FROM profiles
WHERE investigation_on_hold IS NOT NULL
