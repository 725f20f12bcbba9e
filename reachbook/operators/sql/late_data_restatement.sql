-- Weekly fact cells (13 weeks to 2026-06-28) whose sessions, leads or spend differ between staging that keeps
-- the earliest pull of each key and staging that keeps the latest.
WITH web_first_pull AS (
    SELECT property_id, d, min(pull_day) AS pull_day FROM web_parsed WHERE d IS NOT NULL GROUP BY property_id, d
), web_first AS (
    SELECT property_id, d AS date, city, channel_group, coalesce(sessions, 0) AS sessions,
        coalesce(conversions, 0.0) AS conversions
    FROM (
        SELECT DISTINCT p.property_id, p.date AS raw_date, p.d, p.channel_group, p.city, p.source, p.medium,
            p.sessions, p.users, p.conversions, p.event_count, p.pulled_at
        FROM web_parsed p JOIN web_first_pull f ON p.property_id = f.property_id AND p.d = f.d AND p.pull_day = f.pull_day
    )
), ads_first_pull AS (
    SELECT customer_id, campaign_id, date, min(pull_day) AS pull_day
    FROM ads_parsed WHERE date IS NOT NULL GROUP BY customer_id, campaign_id, date
), ads_first AS (
    SELECT date, names.campaign_name AS campaign_name, cost_micros / 1000000.0 AS cost
    FROM (
        SELECT p.date, p.customer_id, p.campaign_id,
            arg_max(struct_pack(campaign_name := p.campaign_name, status := p.status), p.pulled_at) AS names,
            sum(coalesce(p.cost_micros, 0)) AS cost_micros
        FROM ads_parsed p JOIN ads_first_pull f ON p.customer_id = f.customer_id AND p.campaign_id = f.campaign_id
            AND p.date = f.date AND p.pull_day = f.pull_day
        GROUP BY p.date, p.customer_id, p.campaign_id
    )
    WHERE names.status IS NULL OR names.status <> 'REMOVED'
), web_both AS (
    SELECT 'first' AS version, property_id, date, city, channel_group, sessions, conversions FROM web_first
    UNION ALL
    SELECT 'latest', property_id, date, city, channel_group, sessions, conversions FROM web_staged
), ads_both AS (
    SELECT 'first' AS version, date, campaign_name, cost FROM ads_first
    UNION ALL
    SELECT 'latest', date, campaign_name, cost FROM ads_staged
), rows AS (
    SELECT w.version, CAST(date_trunc('week', w.date) AS DATE) AS period_start,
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
            WHEN 'Paid Search' THEN 'paid_search' WHEN 'Cross-network' THEN 'paid_search'
            WHEN 'Organic Search' THEN 'organic' WHEN 'Direct' THEN 'direct' WHEN 'Referral' THEN 'direct'
            ELSE 'other'
        END AS channel,
        w.sessions, w.conversions AS leads, 0.0 AS spend
    FROM web_both w LEFT JOIN web_properties p ON p.property_id = w.property_id
    WHERE w.date BETWEEN DATE '2026-03-30' AND DATE '2026-06-28'
    UNION ALL
    SELECT a.version, CAST(date_trunc('week', a.date) AS DATE),
        CASE
            WHEN contains(lower(a.campaign_name), 'ky') OR contains(lower(a.campaign_name), 'louisville')
              OR contains(lower(a.campaign_name), 'lexington') THEN 'kentucky'
            WHEN contains(lower(a.campaign_name), 'oh') OR contains(lower(a.campaign_name), 'columbus')
              OR contains(lower(a.campaign_name), 'pickerington') OR contains(lower(a.campaign_name), 'new albany') THEN 'ohio'
            WHEN contains(lower(a.campaign_name), 'co') OR contains(lower(a.campaign_name), 'denver') THEN 'colorado'
            WHEN contains(lower(a.campaign_name), 'tx') OR contains(lower(a.campaign_name), 'austin') THEN 'texas'
            WHEN contains(lower(a.campaign_name), 'in') OR contains(lower(a.campaign_name), 'indianapolis') THEN 'indiana'
            ELSE 'unclassified'
        END,
        'paid_search', 0, 0.0, a.cost
    FROM ads_both a
    WHERE a.date BETWEEN DATE '2026-03-30' AND DATE '2026-06-28'
), cells AS (
    SELECT strftime(period_start, '%G-W%V') AS period, market, channel,
        CAST(coalesce(sum(CASE WHEN version = 'first' THEN sessions END), 0) AS BIGINT) AS sessions_first,
        CAST(coalesce(sum(CASE WHEN version = 'latest' THEN sessions END), 0) AS BIGINT) AS sessions_latest,
        coalesce(sum(CASE WHEN version = 'first' THEN leads END), 0.0) AS leads_first,
        coalesce(sum(CASE WHEN version = 'latest' THEN leads END), 0.0) AS leads_latest,
        coalesce(sum(CASE WHEN version = 'first' THEN spend END), 0.0) AS spend_first,
        coalesce(sum(CASE WHEN version = 'latest' THEN spend END), 0.0) AS spend_latest
    FROM rows WHERE market <> 'unclassified'
    GROUP BY period_start, market, channel
)
SELECT * FROM cells
WHERE sessions_first <> sessions_latest OR abs(leads_first - leads_latest) > 1e-6
   OR abs(spend_first - spend_latest) > 1e-6
