-- The weekly run returns the attributed fact of its run date.
SELECT * FROM attributed
