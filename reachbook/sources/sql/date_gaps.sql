-- Days strictly between each property's first and last staged date that have no rows.
WITH days AS (SELECT DISTINCT property_id, date FROM web_staged),
spans AS (SELECT property_id, min(date) AS first_day, max(date) AS last_day FROM days GROUP BY property_id),
candidates AS (
    SELECT property_id, CAST(unnest(generate_series(first_day + 1, last_day - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date
    FROM spans WHERE last_day - first_day >= 2
)
SELECT c.property_id, c.missing_date FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.property_id = c.property_id AND d.date = c.missing_date)
