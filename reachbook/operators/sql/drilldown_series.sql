-- Daily web and ad series per market and channel over the reporting window (full blend).
WITH w AS (
    SELECT date, market, channel, CAST(sum(sessions) AS BIGINT) AS sessions, sum(conversions) AS leads
    FROM web_classified WHERE market <> 'unclassified' GROUP BY date, market, channel
), a AS (
    SELECT date, market, 'paid_search' AS channel, sum(cost) AS spend,
        CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions
    FROM ads_classified WHERE market <> 'unclassified' GROUP BY date, market
)
SELECT coalesce(w.date, a.date) AS date, coalesce(w.market, a.market) AS market,
    coalesce(w.channel, a.channel) AS channel, coalesce(w.sessions, 0) AS sessions, coalesce(w.leads, 0.0) AS leads,
    coalesce(a.spend, 0.0) AS spend, coalesce(a.clicks, 0) AS clicks, coalesce(a.impressions, 0) AS impressions
FROM w FULL OUTER JOIN a ON w.date = a.date AND w.market = a.market AND w.channel = a.channel
