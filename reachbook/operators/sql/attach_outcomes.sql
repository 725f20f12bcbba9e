-- Reported new patients per (month, market) of the fact; the greatest row_seq wins.
SELECT k.month, k.market, coalesce(o.np, 0.0) AS new_patients, o.month IS NOT NULL AS matched
FROM (SELECT DISTINCT month, market FROM fact) k
LEFT JOIN outcome_lookup o ON k.month = o.month AND k.market = o.market
