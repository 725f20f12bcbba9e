SELECT * FROM web_conformed
