-- Change in modelled new patients and cost per new patient from the same market's previous week.
WITH per AS (
    SELECT market, period, period_start, sum(online_nps_attributed) AS new_patients, sum(all_in_cost) AS all_in_cost
    FROM attributed GROUP BY market, period, period_start
), with_cpnp AS (
    SELECT *, CASE WHEN new_patients > 0 THEN all_in_cost / new_patients END AS cpnp FROM per
)
SELECT c.market, c.period, c.period_start, c.new_patients, c.all_in_cost, c.cpnp,
    CASE WHEN p.new_patients > 0 THEN (c.new_patients - p.new_patients) / p.new_patients END AS np_change,
    CASE WHEN p.cpnp > 0 THEN (c.cpnp - p.cpnp) / p.cpnp END AS cpnp_change
FROM with_cpnp c
LEFT JOIN with_cpnp p ON p.market = c.market AND p.period_start = c.period_start - INTERVAL 7 DAY
