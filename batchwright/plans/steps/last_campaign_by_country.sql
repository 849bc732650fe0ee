SELECT country, campaign_name, batch_name FROM latest
