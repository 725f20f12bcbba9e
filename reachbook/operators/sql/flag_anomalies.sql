SELECT period, market, channel, 'paid_spend_no_leads' AS rule, sessions, leads, spend
FROM fact WHERE channel = 'paid_search' AND spend > 0 AND leads = 0
UNION ALL
SELECT period, market, channel, 'sessions_no_leads' AS rule, sessions, leads, spend
FROM fact WHERE sessions > 50 AND leads = 0
