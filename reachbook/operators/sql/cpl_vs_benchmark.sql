-- Blended cost per lead against the 66.02 benchmark, for the overview and each market.
WITH rows AS (
    SELECT 'overview' AS scope, CAST(NULL AS VARCHAR) AS market,
        CASE WHEN leads > 0 THEN round(CAST(media / leads AS DECIMAL(38, 12)), 2)::DOUBLE END AS blended_cpl
    FROM (
        SELECT sum(r.media_spend) AS media,
            CASE WHEN max(o.np) IS NOT NULL THEN max(o.leads) ELSE sum(r.leads) END AS leads
        FROM reporting r
        LEFT JOIN (SELECT month_label, sum(new_patients_online) AS np, sum(total_leads) AS leads
                   FROM outcomes_loaded GROUP BY month_label) o ON o.month_label = r.month
        GROUP BY r.month
    )
    UNION ALL
    SELECT 'market' AS scope, market,
        CASE WHEN leads > 0 THEN round(CAST(media / leads AS DECIMAL(38, 12)), 2)::DOUBLE END AS blended_cpl
    FROM (
        SELECT r.market, sum(r.media_spend) AS media,
            CASE WHEN max(o.np) IS NOT NULL THEN max(o.leads) ELSE sum(r.leads) END AS leads
        FROM reporting r
        LEFT JOIN (SELECT month_label, market, sum(new_patients_online) AS np, sum(total_leads) AS leads
                   FROM outcomes_loaded GROUP BY month_label, market) o
          ON o.month_label = r.month AND o.market = r.market
        GROUP BY r.market
    )
)
SELECT scope, market, blended_cpl, 66.02::DOUBLE AS benchmark,
    round(CAST(blended_cpl - 66.02::DOUBLE AS DECIMAL(38, 12)), 2)::DOUBLE AS difference,
    blended_cpl > 66.02::DOUBLE AS above
FROM rows
