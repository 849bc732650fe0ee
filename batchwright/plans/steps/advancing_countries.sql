SELECT country, batch_name FROM country_plan WHERE NOT held
