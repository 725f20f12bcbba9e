-- Weekly period, period start and month of every valid staged activity date.
SELECT date, strftime(CAST(date_trunc('week', date) AS DATE), '%G-W%V') AS period,
    CAST(date_trunc('week', date) AS DATE) AS period_start,
    strftime(CAST(date_trunc('week', date) AS DATE), '%Y-%m') AS month
FROM (SELECT date FROM web_staged UNION SELECT date FROM ads_staged)
