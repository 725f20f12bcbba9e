-- Whether self-referral category shares sum to one for each month and market with self-referrals.
WITH clean AS (
    SELECT month, lower(regexp_replace(market, '^\s+|\s+$', '', 'g')) AS market,
        lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category, coalesce(new_patients, 0.0) AS new_patients
    FROM (SELECT DISTINCT * FROM referral_counts)
), per AS (
    SELECT month, market, category, sum(new_patients) AS np FROM clean
    WHERE category IN ('online', 'wom_friends_family', 'direct_phone', 'other_self_ref') GROUP BY month, market, category
), shares AS (
    SELECT month, market, np, sum(np) OVER (PARTITION BY month, market) AS self_sum FROM per
)
SELECT month, market, sum(np / self_sum) AS share_sum, abs(sum(np / self_sum) - 1) <= 0.01 AS passed, 'warning' AS severity
FROM shares WHERE self_sum > 0 GROUP BY month, market
