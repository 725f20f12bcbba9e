-- Days whose sessions, leads or spend are far from the median of the same weekday in the 13 weeks before.
WITH rows AS (
    SELECT 'web' AS side, w.date, coalesce(p.market_override, w.city) AS place, p.market_override IS NOT NULL AS named,
        CASE WHEN channel_group IN ('Paid Search', 'Cross-network') THEN 'paid_search' WHEN channel_group = 'Organic Search' THEN 'organic'
             WHEN channel_group IN ('Direct', 'Referral') THEN 'direct' ELSE 'other' END AS channel,
        CAST(sessions AS DOUBLE) AS a, conversions AS b
    FROM web_staged w LEFT JOIN web_properties p ON p.property_id = w.property_id
    UNION ALL
    SELECT 'ads', date, campaign_name, false, 'paid_search', cost, NULL FROM ads_staged
), placed AS (
    SELECT *, CASE WHEN named THEN place
        WHEN regexp_matches(lower(place), 'ky|louisville|lexington') THEN 'kentucky'
        WHEN regexp_matches(lower(place), 'oh|columbus|pickerington|new albany') THEN 'ohio'
        WHEN regexp_matches(lower(place), 'co|denver') THEN 'colorado'
        WHEN regexp_matches(lower(place), 'tx|austin') THEN 'texas'
        WHEN regexp_matches(lower(place), 'in|indianapolis') THEN 'indiana' END AS market
    FROM rows
), daily AS (
    SELECT side, market, channel, date, sum(a) AS a, sum(b) AS b FROM placed WHERE market IS NOT NULL GROUP BY ALL
), days AS (
    SELECT side, market, channel, CAST(unnest(generate_series(min(date), (SELECT max(date) FROM daily z WHERE z.side = d.side), INTERVAL 1 DAY)) AS DATE) AS date
    FROM daily d GROUP BY side, market, channel
), series AS (
    SELECT market, channel, date, CASE side WHEN 'web' THEN 'sessions' ELSE 'spend' END AS measure, coalesce(a, 0) AS value
    FROM days LEFT JOIN daily USING (side, market, channel, date)
    UNION ALL
    SELECT market, channel, date, 'leads', coalesce(b, 0) FROM days LEFT JOIN daily USING (side, market, channel, date) WHERE side = 'web'
), earlier AS (
    SELECT s.date, s.market, s.channel, s.measure, s.value, list(e.value) AS before
    FROM series s JOIN series e ON e.market = s.market AND e.channel = s.channel AND e.measure = s.measure
        AND s.date - e.date BETWEEN 7 AND 91 AND (s.date - e.date) % 7 = 0
    GROUP BY ALL HAVING count(*) = 13
), judged AS (
    SELECT * EXCLUDE before, list_median(before) AS expected, list_median(list_transform(before, lambda v: abs(v - list_median(before)))) AS spread FROM earlier
)
SELECT date, market, channel, measure, value, expected, (value - expected) / greatest(spread, 1) AS score
FROM judged WHERE abs(value - expected) / greatest(spread, 1) > 8
