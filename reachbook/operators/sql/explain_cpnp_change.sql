-- Weekly change in cost per new patient of each market, and the five effects it consists of.
WITH week AS (
    SELECT market, period, period_start, sum(online_nps_attributed) AS n, sum(media_spend) AS s, sum(agency_fee) AS f, sum(clicks) AS k
    FROM attributed GROUP BY ALL
), campaign AS (
    SELECT market, period_start, customer_id, campaign_id, sum(cost) AS cost, sum(clicks) AS clicks
    FROM ads_classified GROUP BY ALL HAVING sum(clicks) > 0
), price AS (
    SELECT b.market, b.period_start, sum(b.clicks * (b.cost / b.clicks - a.cost / a.clicks)) AS total
    FROM campaign b JOIN campaign a
        ON a.market = b.market AND a.customer_id = b.customer_id AND a.campaign_id = b.campaign_id AND a.period_start = b.period_start - INTERVAL 7 DAY
    GROUP BY ALL
), effects AS (
    SELECT b.market, b.period, (b.s + b.f) / b.n AS cpnp, (b.s + b.f) / b.n - (a.s + a.f) / a.n AS cpnp_change,
        coalesce(p.total, 0) / b.n AS price_effect,
        CASE WHEN a.k = 0 THEN 0 ELSE (b.k - a.k) * a.s / a.k / b.n END AS volume_effect,
        (b.s - a.s) / b.n AS spend_effect, (b.f - a.f) / b.n AS fee_effect, (a.s + a.f) * (1 / b.n - 1 / a.n) AS patient_effect
    FROM week b JOIN week a ON a.market = b.market AND a.period_start = b.period_start - INTERVAL 7 DAY
    LEFT JOIN price p ON p.market = b.market AND p.period_start = b.period_start
    WHERE a.n > 0 AND b.n > 0
)
SELECT market, period, round(cpnp, 4) AS cpnp, round(cpnp_change, 4) AS cpnp_change, round(price_effect, 4) AS price_effect,
    round(volume_effect, 4) AS volume_effect, round(spend_effect - price_effect - volume_effect, 4) AS mix_effect,
    round(fee_effect, 4) AS fee_effect, round(patient_effect, 4) AS patient_effect
FROM effects
