SELECT * FROM web_staged
