-- Headline checks on the rounded overview row of the reporting month.
WITH o AS (
    SELECT CASE WHEN np > 0 THEN round(CAST(all_in / np AS DECIMAL(38, 12)), 2)::DOUBLE END AS cpnp,
        round(CAST(np AS DECIMAL(38, 12)), 1)::DOUBLE - CAST(round_even(leads, 0) AS BIGINT) AS excess
    FROM (
        SELECT sum(r.all_in_cost) AS all_in, coalesce(max(o.np), sum(r.online_nps_attributed)) AS np,
            CASE WHEN max(o.np) IS NOT NULL THEN max(o.leads) ELSE sum(r.leads) END AS leads
        FROM reporting r
        LEFT JOIN (SELECT month_label, sum(new_patients_online) AS np, sum(total_leads) AS leads
                   FROM outcomes_loaded GROUP BY month_label) o ON o.month_label = r.month
        GROUP BY r.month
    )
), one AS (SELECT max(cpnp) AS cpnp, max(excess) AS excess FROM o)
SELECT 'cost_per_outcome_positive' AS name, coalesce(cpnp > 0, true) AS passed, 'error' AS severity, cpnp AS observed FROM one
UNION ALL
SELECT 'outcomes_lte_leads', coalesce(excess <= 0, true), 'error', CAST(excess AS DOUBLE) FROM one
