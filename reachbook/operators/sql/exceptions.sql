-- This run's exceptions: market cost per new patient above 600, campaign CPC moves beyond 15% between the
-- last two weeks of the window (2026-06-15 and 2026-06-22), and market new-patient drops beyond 20% in the
-- last week.
WITH market_kpis AS (
    SELECT r.month, r.market, sum(r.all_in_cost) AS all_in, coalesce(max(o.np), sum(r.online_nps_attributed)) AS np
    FROM reporting r
    LEFT JOIN (SELECT month_label, market, sum(new_patients_online) AS np FROM outcomes_loaded GROUP BY month_label, market) o
      ON o.month_label = r.month AND o.market = r.market
    GROUP BY r.month, r.market
), cpnp AS (
    SELECT 'cpnp_above_ceiling' AS kind, market AS subject, month AS period,
        round(CAST(all_in / np AS DECIMAL(38, 12)), 2)::DOUBLE AS value, 600.0 AS threshold
    FROM market_kpis WHERE np > 0 AND round(CAST(all_in / np AS DECIMAL(38, 12)), 2)::DOUBLE > 600
), camp AS (
    SELECT customer_id, campaign_id,
        sum(CASE WHEN date BETWEEN DATE '2026-06-22' AND DATE '2026-06-28' THEN cost END) AS cost_l,
        sum(CASE WHEN date BETWEEN DATE '2026-06-22' AND DATE '2026-06-28' THEN clicks END) AS clicks_l,
        sum(CASE WHEN date BETWEEN DATE '2026-06-15' AND DATE '2026-06-21' THEN cost END) AS cost_p,
        sum(CASE WHEN date BETWEEN DATE '2026-06-15' AND DATE '2026-06-21' THEN clicks END) AS clicks_p
    FROM ads_staged WHERE date BETWEEN DATE '2026-06-15' AND DATE '2026-06-28'
    GROUP BY customer_id, campaign_id
), moves AS (
    SELECT customer_id, campaign_id,
        ((cost_l / clicks_l) - (cost_p / clicks_p)) / (cost_p / clicks_p) AS value
    FROM camp WHERE clicks_l > 0 AND clicks_p > 0 AND cost_p / clicks_p <> 0
), cpc AS (
    SELECT 'cpc_move' AS kind, CAST(customer_id AS VARCHAR) || '|' || CAST(campaign_id AS VARCHAR) AS subject,
        '2026-W26' AS period, value, 0.15 AS threshold
    FROM moves WHERE abs(value) > 0.15
), weekly AS (
    SELECT market, period_start, sum(online_nps_attributed) AS np FROM attributed GROUP BY market, period_start
), drops AS (
    SELECT 'np_drop' AS kind, c.market AS subject, '2026-W26' AS period, (c.np - p.np) / p.np AS value, -0.20 AS threshold
    FROM weekly c JOIN weekly p ON p.market = c.market AND p.period_start = c.period_start - INTERVAL 7 DAY
    WHERE c.period_start = DATE '2026-06-22' AND p.np > 0 AND (c.np - p.np) / p.np < -0.20
)
SELECT kind, subject, period, CAST(value AS DOUBLE) AS value, CAST(threshold AS DOUBLE) AS threshold FROM cpnp
UNION ALL SELECT kind, subject, period, value, CAST(threshold AS DOUBLE) FROM cpc
UNION ALL SELECT kind, subject, period, value, CAST(threshold AS DOUBLE) FROM drops
