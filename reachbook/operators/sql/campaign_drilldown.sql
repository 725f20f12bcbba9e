-- Spend, clicks, cost per click and ad leads per campaign over the reporting window.
WITH per AS (
    SELECT customer_id, campaign_id, arg_max(campaign_name, date) AS campaign_name, sum(cost) AS spend,
        CAST(sum(clicks) AS BIGINT) AS clicks, sum(conversions) AS leads
    FROM ads_staged WHERE date BETWEEN DATE '2026-03-30' AND DATE '2026-06-28'
    GROUP BY customer_id, campaign_id
)
SELECT customer_id, campaign_id, campaign_name,
    CASE
        WHEN contains(lower(campaign_name), 'ky') OR contains(lower(campaign_name), 'louisville')
          OR contains(lower(campaign_name), 'lexington') THEN 'kentucky'
        WHEN contains(lower(campaign_name), 'oh') OR contains(lower(campaign_name), 'columbus')
          OR contains(lower(campaign_name), 'pickerington') OR contains(lower(campaign_name), 'new albany') THEN 'ohio'
        WHEN contains(lower(campaign_name), 'co') OR contains(lower(campaign_name), 'denver') THEN 'colorado'
        WHEN contains(lower(campaign_name), 'tx') OR contains(lower(campaign_name), 'austin') THEN 'texas'
        WHEN contains(lower(campaign_name), 'in') OR contains(lower(campaign_name), 'indianapolis') THEN 'indiana'
        ELSE 'unclassified'
    END AS market,
    spend, clicks, CASE WHEN clicks > 0 THEN spend / clicks END AS cpc, leads,
    CAST(NULL AS DOUBLE) AS new_patients, CAST(NULL AS DOUBLE) AS cpnp
FROM per
