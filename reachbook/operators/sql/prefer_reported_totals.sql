-- Reported sums where reports exist, else modelled sums; per (month, market) and per month.
SELECT a.month, a.market, r.month IS NOT NULL AS reported,
    CASE WHEN r.month IS NOT NULL THEN r.np ELSE a.np END AS new_patients,
    CASE WHEN r.month IS NOT NULL THEN r.leads ELSE a.leads END AS leads
FROM (
    SELECT month, market, sum(online_nps_attributed) AS np, sum(leads) AS leads FROM attributed GROUP BY month, market
) a
LEFT JOIN (
    SELECT month_label AS month, market, sum(new_patients_online) AS np, sum(total_leads) AS leads
    FROM outcomes_loaded GROUP BY month_label, market
) r ON a.month = r.month AND a.market = r.market
UNION ALL
SELECT a.month, NULL AS market, r.month IS NOT NULL AS reported,
    CASE WHEN r.month IS NOT NULL THEN r.np ELSE a.np END AS new_patients,
    CASE WHEN r.month IS NOT NULL THEN r.leads ELSE a.leads END AS leads
FROM (SELECT month, sum(online_nps_attributed) AS np, sum(leads) AS leads FROM attributed GROUP BY month) a
LEFT JOIN (
    SELECT month_label AS month, sum(new_patients_online) AS np, sum(total_leads) AS leads
    FROM outcomes_loaded GROUP BY month_label
) r ON a.month = r.month
