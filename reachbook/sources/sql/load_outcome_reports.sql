SELECT * FROM outcomes_loaded
