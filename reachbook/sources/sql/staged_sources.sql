-- Staged web, ad and outcome rows: shared common table expressions.
web_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(trim(date) AS DATE) END AS d,
        DATE '1970-01-01' + CAST(floor(epoch_us(pulled_at) / 86400000000) AS INTEGER) AS pull_day
    FROM web_traffic
),
web_latest AS (
    SELECT property_id, d, max(pull_day) AS pull_day
    FROM web_parsed WHERE d IS NOT NULL GROUP BY property_id, d
),
web_staged AS (
    SELECT property_id, d AS date, channel_group, city, source, medium,
        coalesce(sessions, 0) AS sessions, coalesce(users, 0) AS users,
        coalesce(conversions, 0.0) AS conversions, coalesce(event_count, 0) AS event_count, pulled_at
    FROM (
        SELECT DISTINCT p.property_id, p.date AS raw_date, p.d, p.channel_group, p.city, p.source, p.medium,
            p.sessions, p.users, p.conversions, p.event_count, p.pulled_at
        FROM web_parsed p JOIN web_latest l
          ON p.property_id = l.property_id AND p.d = l.d AND p.pull_day = l.pull_day
    )
),
ads_flat AS (
    SELECT DISTINCT segments.date AS date_text, customer.id AS customer_id,
        customer.descriptive_name AS account_name, campaign.id AS campaign_id,
        campaign.name AS campaign_name, campaign.status AS status, metrics IS NULL AS no_metrics,
        metrics.clicks AS clicks, metrics.impressions AS impressions,
        metrics.cost_micros AS cost_micros, metrics.conversions AS conversions, pulled_at
    FROM ad_performance
),
ads_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(date_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(trim(date_text) AS DATE) END AS date,
        DATE '1970-01-01' + CAST(floor(epoch_us(pulled_at) / 86400000000) AS INTEGER) AS pull_day
    FROM ads_flat
),
ads_latest AS (
    SELECT customer_id, campaign_id, date, max(pull_day) AS pull_day
    FROM ads_parsed WHERE date IS NOT NULL GROUP BY customer_id, campaign_id, date
),
ads_grouped AS (
    SELECT p.date, p.customer_id, p.campaign_id,
        arg_max(struct_pack(account_name := p.account_name, campaign_name := p.campaign_name, status := p.status),
                p.pulled_at) AS names,
        CAST(sum(coalesce(p.clicks, 0)) AS BIGINT) AS clicks,
        CAST(sum(coalesce(p.impressions, 0)) AS BIGINT) AS impressions,
        CAST(sum(coalesce(p.cost_micros, 0)) AS BIGINT) AS cost_micros,
        sum(coalesce(p.conversions, 0.0)) AS conversions
    FROM ads_parsed p JOIN ads_latest l
      ON p.customer_id = l.customer_id AND p.campaign_id = l.campaign_id
     AND p.date = l.date AND p.pull_day = l.pull_day
    GROUP BY p.date, p.customer_id, p.campaign_id
),
ads_staged AS (
    SELECT date, customer_id, names.account_name AS account_name, campaign_id,
        names.campaign_name AS campaign_name, names.status AS status, clicks, impressions,
        cost_micros / 1000000.0 AS cost, conversions
    FROM ads_grouped
    WHERE names.status IS NULL OR names.status <> 'REMOVED'
),
outcomes_loaded AS (
    SELECT year, month, printf('%d-%02d', year, month) AS month_label,
        lower(regexp_replace(market, '^\s+|\s+$', '', 'g')) AS market,
        coalesce(new_patients_online, 0.0) AS new_patients_online,
        coalesce(total_leads, 0.0) AS total_leads,
        coalesce(paid_conversions, 0.0) AS paid_conversions,
        coalesce(organic_conversions, 0.0) AS organic_conversions,
        row_seq
    FROM outcome_reports
)
