-- Weekly run as of 2026-06-29 over 13 weeks (2026-03-30 to 2026-06-28): from staged rows to the
-- attributed fact. Markets in priority order with their tokens; channels by exact channel group.
web_classified AS (
    SELECT w.*,
        coalesce(p.market_override,
            CASE
                WHEN contains(lower(w.city), 'ky') OR contains(lower(w.city), 'louisville')
                  OR contains(lower(w.city), 'lexington') THEN 'kentucky'
                WHEN contains(lower(w.city), 'oh') OR contains(lower(w.city), 'columbus')
                  OR contains(lower(w.city), 'pickerington') OR contains(lower(w.city), 'new albany') THEN 'ohio'
                WHEN contains(lower(w.city), 'co') OR contains(lower(w.city), 'denver') THEN 'colorado'
                WHEN contains(lower(w.city), 'tx') OR contains(lower(w.city), 'austin') THEN 'texas'
                WHEN contains(lower(w.city), 'in') OR contains(lower(w.city), 'indianapolis') THEN 'indiana'
                ELSE 'unclassified'
            END) AS market,
        CASE w.channel_group
            WHEN 'Paid Search' THEN 'paid_search'
            WHEN 'Cross-network' THEN 'paid_search'
            WHEN 'Organic Search' THEN 'organic'
            WHEN 'Direct' THEN 'direct'
            WHEN 'Referral' THEN 'direct'
            ELSE 'other'
        END AS channel,
        CAST(date_trunc('week', w.date) AS DATE) AS period_start
    FROM web_staged w LEFT JOIN web_properties p ON w.property_id = p.property_id
    WHERE w.date BETWEEN DATE '2026-03-30' AND DATE '2026-06-28'
),
web_agg AS (
    SELECT strftime(period_start, '%G-W%V') AS period, period_start, strftime(period_start, '%Y-%m') AS month,
        market, channel, CAST(sum(sessions) AS BIGINT) AS sessions, sum(conversions) AS leads
    FROM web_classified WHERE market <> 'unclassified'
    GROUP BY period_start, market, channel
),
ads_classified AS (
    SELECT a.*,
        CASE
            WHEN contains(lower(a.campaign_name), 'ky') OR contains(lower(a.campaign_name), 'louisville')
              OR contains(lower(a.campaign_name), 'lexington') THEN 'kentucky'
            WHEN contains(lower(a.campaign_name), 'oh') OR contains(lower(a.campaign_name), 'columbus')
              OR contains(lower(a.campaign_name), 'pickerington') OR contains(lower(a.campaign_name), 'new albany') THEN 'ohio'
            WHEN contains(lower(a.campaign_name), 'co') OR contains(lower(a.campaign_name), 'denver') THEN 'colorado'
            WHEN contains(lower(a.campaign_name), 'tx') OR contains(lower(a.campaign_name), 'austin') THEN 'texas'
            WHEN contains(lower(a.campaign_name), 'in') OR contains(lower(a.campaign_name), 'indianapolis') THEN 'indiana'
            ELSE 'unclassified'
        END AS market,
        CAST(date_trunc('week', a.date) AS DATE) AS period_start
    FROM ads_staged a
    WHERE a.date BETWEEN DATE '2026-03-30' AND DATE '2026-06-28'
),
ads_agg AS (
    SELECT strftime(period_start, '%G-W%V') AS period, period_start, strftime(period_start, '%Y-%m') AS month,
        market, 'paid_search' AS channel, sum(cost) AS spend,
        CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions
    FROM ads_classified WHERE market <> 'unclassified'
    GROUP BY period_start, market
),
fact AS (
    SELECT coalesce(w.period, a.period) AS period, coalesce(w.period_start, a.period_start) AS period_start,
        coalesce(w.month, a.month) AS month, coalesce(w.market, a.market) AS market,
        coalesce(w.channel, a.channel) AS channel,
        coalesce(w.sessions, 0) AS sessions, coalesce(w.leads, 0.0) AS leads,
        coalesce(a.spend, 0.0) AS spend, coalesce(a.clicks, 0) AS clicks, coalesce(a.impressions, 0) AS impressions
    FROM web_agg w FULL OUTER JOIN ads_agg a
      ON w.period = a.period AND w.market = a.market AND w.channel = a.channel
),
fee_weights AS (
    SELECT *,
        CASE channel WHEN 'paid_search' THEN greatest(0.0, spend)
                     WHEN 'organic' THEN greatest(0.0, leads) END AS weight,
        CASE channel WHEN 'paid_search' THEN (CAST(22850 AS DOUBLE) / 4.33) * 0.6
                     WHEN 'organic' THEN (CAST(22850 AS DOUBLE) / 4.33) * 0.4 END AS pool
    FROM fact
),
costed AS (
    SELECT period, period_start, month, market, channel, sessions, leads, spend, clicks, impressions,
        spend AS media_spend, fee AS agency_fee, spend + fee AS all_in_cost
    FROM (
        SELECT *,
            CASE WHEN pool IS NULL THEN 0.0
                 WHEN sum(weight) OVER (PARTITION BY period, channel) > 0
                     THEN pool * weight / sum(weight) OVER (PARTITION BY period, channel)
                 ELSE pool / count(*) OVER (PARTITION BY period, channel) END AS fee
        FROM fee_weights
    )
),
with_ol AS (
    SELECT *, CASE WHEN channel IN ('paid_search', 'organic', 'gbp', 'direct') THEN leads ELSE 0.0 END AS ol
    FROM costed
),
outcome_lookup AS (
    SELECT month_label AS month, market, arg_max(new_patients_online, row_seq) AS np
    FROM outcomes_loaded GROUP BY month_label, market
),
attributed AS (
    SELECT c.period, c.period_start, c.month, c.market, c.channel, c.sessions, c.leads, c.spend, c.clicks,
        c.impressions, c.media_spend, c.agency_fee, c.all_in_cost,
        CASE WHEN sum(c.ol) OVER (PARTITION BY c.period, c.market) > 0
             THEN c.ol / sum(c.ol) OVER (PARTITION BY c.period, c.market) ELSE 0.0 END AS online_lead_share,
        CASE WHEN o.month IS NOT NULL AND sum(c.ol) OVER (PARTITION BY c.month, c.market) > 0
             THEN o.np * c.ol / sum(c.ol) OVER (PARTITION BY c.month, c.market) ELSE 0.0 END
            AS online_nps_attributed,
        CASE WHEN (SELECT count(*) FROM outcomes_loaded) > 0 THEN 'proportional_from_online_leads'
             ELSE 'unavailable' END AS attribution_method
    FROM with_ol c LEFT JOIN outcome_lookup o ON c.month = o.month AND c.market = o.market
),
per_month AS (
    SELECT month, count(DISTINCT period) AS n FROM attributed GROUP BY month
),
reporting_month AS (
    SELECT coalesce(max(CASE WHEN n >= 4 THEN month END), max(month)) AS month FROM per_month
),
reporting AS (
    SELECT * FROM attributed WHERE month = (SELECT month FROM reporting_month)
)
