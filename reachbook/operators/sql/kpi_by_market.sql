-- KPIs per market of the reporting month; reported totals where the market has reports.
SELECT month, market,
    round(CAST(np AS DECIMAL(38, 12)), 1)::DOUBLE AS online_new_patients,
    CAST(round_even(leads, 0) AS BIGINT) AS total_leads,
    round(CAST(all_in AS DECIMAL(38, 12)), 2)::DOUBLE AS all_in_cost,
    round(CAST(media AS DECIMAL(38, 12)), 2)::DOUBLE AS media_spend,
    round(CAST(np * 3500 - all_in AS DECIMAL(38, 12)), 2)::DOUBLE AS marketing_profitability,
    CASE WHEN all_in > 0 THEN round(CAST((np * 3500 - all_in) / all_in AS DECIMAL(38, 12)), 4)::DOUBLE END AS roi,
    CASE WHEN np > 0 THEN round(CAST(all_in / np AS DECIMAL(38, 12)), 2)::DOUBLE END AS cost_per_online_new_patient,
    CASE WHEN leads > 0 THEN round(CAST(media / leads AS DECIMAL(38, 12)), 2)::DOUBLE END AS blended_cpl
FROM (
    SELECT r.month, r.market, sum(r.all_in_cost) AS all_in, sum(r.media_spend) AS media,
        coalesce(max(o.np), sum(r.online_nps_attributed)) AS np,
        CASE WHEN max(o.np) IS NOT NULL THEN max(o.leads) ELSE sum(r.leads) END AS leads
    FROM reporting r
    LEFT JOIN (
        SELECT month_label, market, sum(new_patients_online) AS np, sum(total_leads) AS leads
        FROM outcomes_loaded GROUP BY month_label, market
    ) o ON o.month_label = r.month AND o.market = r.market
    GROUP BY r.month, r.market
)
