-- Measured new patients per period, market and channel where a market-month has them.
WITH d AS (
    SELECT period, lower(regexp_replace(market, '^\s+|\s+$', '', 'g')) AS market, channel,
        sum(coalesce(new_patients, 0.0)) AS np
    FROM (SELECT DISTINCT * FROM direct_outcomes) GROUP BY ALL
), covered AS (
    SELECT DISTINCT a.month, a.market FROM attributed a
    WHERE EXISTS (SELECT 1 FROM d WHERE d.period = a.period AND d.market = a.market)
)
SELECT a.period, a.month, a.market, a.channel,
    CASE WHEN c.month IS NOT NULL THEN coalesce(d.np, 0.0) ELSE a.online_nps_attributed END AS online_nps_attributed,
    CASE WHEN c.month IS NOT NULL THEN 'direct_from_key_events' ELSE a.attribution_method END AS attribution_method
FROM attributed a
LEFT JOIN covered c ON c.month = a.month AND c.market = a.market
LEFT JOIN d ON d.period = a.period AND d.market = a.market AND d.channel = a.channel
