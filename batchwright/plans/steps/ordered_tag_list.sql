SELECT model_type, model_id, decision FROM profiles WHERE decision IS NOT NULL
