SELECT * FROM ads_agg
