-- Funnel steps per market and channel of the reporting month.
WITH sums AS (
    SELECT market, channel, sum(spend) AS spend, CAST(sum(clicks) AS DOUBLE) AS clicks, sum(leads) AS leads,
        CAST(sum(sessions) AS DOUBLE) AS sessions, sum(online_nps_attributed) AS new_patients
    FROM reporting GROUP BY market, channel
), steps AS (
    SELECT market, channel, 1 AS step_no, 'spend' AS step, spend AS value, NULL::DOUBLE AS prev FROM sums WHERE channel = 'paid_search'
    UNION ALL SELECT market, channel, 2, 'clicks', clicks, spend FROM sums WHERE channel = 'paid_search'
    UNION ALL SELECT market, channel, 3, 'leads', leads, clicks FROM sums WHERE channel = 'paid_search'
    UNION ALL SELECT market, channel, 4, 'new_patients', new_patients, leads FROM sums WHERE channel = 'paid_search'
    UNION ALL SELECT market, channel, 1, 'sessions', sessions, NULL::DOUBLE FROM sums WHERE channel <> 'paid_search'
    UNION ALL SELECT market, channel, 2, 'leads', leads, sessions FROM sums WHERE channel <> 'paid_search'
    UNION ALL SELECT market, channel, 3, 'new_patients', new_patients, leads FROM sums WHERE channel <> 'paid_search'
)
SELECT market, channel, CAST(step_no AS INTEGER) AS step_no, step, value,
    CASE WHEN prev > 0 THEN value / prev END AS rate
FROM steps
