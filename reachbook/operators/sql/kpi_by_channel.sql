-- KPIs per channel of the reporting month from modelled new patients and web leads.
SELECT month, channel,
    round(CAST(np AS DECIMAL(38, 12)), 1)::DOUBLE AS online_new_patients,
    CAST(round_even(leads, 0) AS BIGINT) AS total_leads,
    round(CAST(all_in AS DECIMAL(38, 12)), 2)::DOUBLE AS all_in_cost,
    round(CAST(media AS DECIMAL(38, 12)), 2)::DOUBLE AS media_spend,
    round(CAST(np * 3500 - all_in AS DECIMAL(38, 12)), 2)::DOUBLE AS marketing_profitability,
    CASE WHEN all_in > 0 THEN round(CAST((np * 3500 - all_in) / all_in AS DECIMAL(38, 12)), 4)::DOUBLE END AS roi,
    CASE WHEN np > 0 THEN round(CAST(all_in / np AS DECIMAL(38, 12)), 2)::DOUBLE END AS cost_per_online_new_patient,
    CASE WHEN leads > 0 THEN round(CAST(media / leads AS DECIMAL(38, 12)), 2)::DOUBLE END AS blended_cpl
FROM (
    SELECT month, channel, sum(online_nps_attributed) AS np, sum(leads) AS leads,
        sum(all_in_cost) AS all_in, sum(media_spend) AS media
    FROM reporting GROUP BY month, channel
)
