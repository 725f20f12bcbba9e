-- One row per configured dashboard view: overview, six markets, five channels and their 30 pairs.
WITH markets(market) AS (VALUES ('kentucky'), ('ohio'), ('colorado'), ('texas'), ('indiana'), ('minnesota')),
channels(channel) AS (VALUES ('paid_search'), ('organic'), ('gbp'), ('direct'), ('other')),
views AS (
    SELECT 'overview' AS scope, CAST(NULL AS VARCHAR) AS market, CAST(NULL AS VARCHAR) AS channel
    UNION ALL SELECT 'market', market, NULL FROM markets
    UNION ALL SELECT 'channel', NULL, channel FROM channels
    UNION ALL SELECT 'market_channel', market, channel FROM markets CROSS JOIN channels
),
sums AS (
    SELECT 'overview' AS scope, NULL::VARCHAR AS market, NULL::VARCHAR AS channel,
        coalesce(max(o.np), sum(r.online_nps_attributed)) AS np,
        CASE WHEN max(o.np) IS NOT NULL THEN max(o.leads) ELSE sum(r.leads) END AS leads,
        sum(r.all_in_cost) AS all_in, sum(r.media_spend) AS media
    FROM reporting r
    LEFT JOIN (SELECT month_label, sum(new_patients_online) AS np, sum(total_leads) AS leads
               FROM outcomes_loaded GROUP BY month_label) o ON o.month_label = r.month
    GROUP BY r.month
    UNION ALL
    SELECT 'market', r.market, NULL,
        coalesce(max(o.np), sum(r.online_nps_attributed)),
        CASE WHEN max(o.np) IS NOT NULL THEN max(o.leads) ELSE sum(r.leads) END,
        sum(r.all_in_cost), sum(r.media_spend)
    FROM reporting r
    LEFT JOIN (SELECT month_label, market, sum(new_patients_online) AS np, sum(total_leads) AS leads
               FROM outcomes_loaded GROUP BY month_label, market) o ON o.month_label = r.month AND o.market = r.market
    GROUP BY r.market
    UNION ALL
    SELECT 'channel', NULL, channel, sum(online_nps_attributed), sum(leads), sum(all_in_cost), sum(media_spend)
    FROM reporting GROUP BY channel
    UNION ALL
    SELECT 'market_channel', market, channel, sum(online_nps_attributed), sum(leads), sum(all_in_cost), sum(media_spend)
    FROM reporting GROUP BY market, channel
),
kpis AS (
    SELECT scope, market, channel,
        round(CAST(np AS DECIMAL(38, 12)), 1)::DOUBLE AS online_new_patients,
        CAST(round_even(leads, 0) AS BIGINT) AS total_leads,
        round(CAST(all_in AS DECIMAL(38, 12)), 2)::DOUBLE AS all_in_cost,
        round(CAST(media AS DECIMAL(38, 12)), 2)::DOUBLE AS media_spend,
        round(CAST(np * 3500 - all_in AS DECIMAL(38, 12)), 2)::DOUBLE AS marketing_profitability,
        CASE WHEN all_in > 0 THEN round(CAST((np * 3500 - all_in) / all_in AS DECIMAL(38, 12)), 4)::DOUBLE END AS roi,
        CASE WHEN np > 0 THEN round(CAST(all_in / np AS DECIMAL(38, 12)), 2)::DOUBLE END AS cost_per_online_new_patient,
        CASE WHEN leads > 0 THEN round(CAST(media / leads AS DECIMAL(38, 12)), 2)::DOUBLE END AS blended_cpl
    FROM sums
)
SELECT v.scope, v.market, v.channel,
    CASE WHEN v.market = 'minnesota' THEN 'tbd' WHEN k.scope IS NOT NULL THEN 'ok' ELSE 'empty' END AS status,
    CASE WHEN v.market = 'minnesota' THEN NULL ELSE k.online_new_patients END AS online_new_patients,
    CASE WHEN v.market = 'minnesota' THEN NULL ELSE k.total_leads END AS total_leads,
    CASE WHEN v.market = 'minnesota' THEN NULL ELSE k.all_in_cost END AS all_in_cost,
    CASE WHEN v.market = 'minnesota' THEN NULL ELSE k.media_spend END AS media_spend,
    CASE WHEN v.market = 'minnesota' THEN NULL ELSE k.marketing_profitability END AS marketing_profitability,
    CASE WHEN v.market = 'minnesota' THEN NULL ELSE k.roi END AS roi,
    CASE WHEN v.market = 'minnesota' THEN NULL ELSE k.cost_per_online_new_patient END AS cost_per_online_new_patient,
    CASE WHEN v.market = 'minnesota' THEN NULL ELSE k.blended_cpl END AS blended_cpl
FROM views v
LEFT JOIN kpis k ON k.scope = v.scope AND k.market IS NOT DISTINCT FROM v.market
    AND k.channel IS NOT DISTINCT FROM v.channel
