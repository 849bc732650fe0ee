SELECT country, campaign_name, batch_name FROM countries JOIN latest USING (country)
