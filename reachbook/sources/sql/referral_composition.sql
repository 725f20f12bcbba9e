-- Self-referral composition per month, market and category.
WITH clean AS (
    SELECT month, lower(regexp_replace(market, '^\s+|\s+$', '', 'g')) AS market,
        lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category, coalesce(new_patients, 0.0) AS new_patients
    FROM (SELECT DISTINCT * FROM referral_counts)
), per AS (
    SELECT month, market, category, sum(new_patients) AS new_patients FROM clean
    WHERE category IN ('online', 'wom_friends_family', 'direct_phone', 'other_self_ref', 'physician_referrals')
    GROUP BY month, market, category
), sums AS (
    SELECT *,
        sum(CASE WHEN category <> 'physician_referrals' THEN new_patients ELSE 0 END) OVER (PARTITION BY month, market) AS self_sum,
        sum(CASE WHEN category = 'online' THEN new_patients ELSE 0 END) OVER (PARTITION BY month, market) AS online,
        sum(CASE WHEN category = 'physician_referrals' THEN new_patients ELSE 0 END) OVER (PARTITION BY month, market) AS phys
    FROM per
)
SELECT month, market, category, new_patients,
    CASE WHEN category <> 'physician_referrals' AND self_sum > 0 THEN new_patients / self_sum END AS share_of_self_referrals,
    CASE WHEN self_sum > 0 THEN online / self_sum END AS online_pct_of_self_referrals,
    CASE WHEN self_sum + phys > 0 THEN self_sum / (self_sum + phys) END AS self_referrals_pct_of_total
FROM sums
