SELECT * FROM costed
