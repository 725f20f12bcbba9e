-- The transformed snapshot of run date 2026-06-29 read back: the attributed fact with its run date.
SELECT DATE '2026-06-29' AS run_date, * FROM attributed
