SELECT * FROM model_tags WHERE model_type = 'Case'
