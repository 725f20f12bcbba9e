SELECT * FROM ads_staged
