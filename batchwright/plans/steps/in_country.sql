SELECT model_type, model_id, country, region FROM profiles JOIN countries USING (country)
