-- The weekly window of 13 complete weeks before 2026-06-29 and the staged rows inside it.
SELECT 'weekly' AS cadence, DATE '2026-06-29' AS as_of, DATE '2026-03-30' AS window_start, DATE '2026-06-28' AS window_end,
    (SELECT CAST(count(*) AS BIGINT) FROM web_staged WHERE date BETWEEN DATE '2026-03-30' AND DATE '2026-06-28') AS web_rows,
    (SELECT CAST(count(*) AS BIGINT) FROM ads_staged WHERE date BETWEEN DATE '2026-03-30' AND DATE '2026-06-28') AS ad_rows
