SELECT * FROM web_agg
