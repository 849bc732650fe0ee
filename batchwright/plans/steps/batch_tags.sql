SELECT model_type, model_id, tag_id, name AS tag_name, category AS tag_category_id
FROM active
WHERE starts_with(name, 'Batch')
