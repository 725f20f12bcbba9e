-- The 100-day lookback ending 2026-06-29 and the staged rows inside it.
SELECT DATE '2026-06-29' AS as_of, DATE '2026-03-21' AS window_start, DATE '2026-06-29' AS window_end,
    (SELECT CAST(count(*) AS BIGINT) FROM web_staged WHERE date BETWEEN DATE '2026-03-21' AND DATE '2026-06-29') AS web_rows,
    (SELECT CAST(count(*) AS BIGINT) FROM ads_staged WHERE date BETWEEN DATE '2026-03-21' AND DATE '2026-06-29') AS ad_rows
