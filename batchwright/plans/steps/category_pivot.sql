SELECT model_type, model_id, country, region, batch
FROM profiles
WHERE coalesce(country, region, batch) IS NOT NULL
