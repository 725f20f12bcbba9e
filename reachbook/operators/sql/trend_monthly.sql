-- Reported new patients (all markets, corrections included) and ROI per month of the fact.
SELECT a.month,
    round(CAST(coalesce(o.np, 0.0) AS DECIMAL(38, 12)), 1)::DOUBLE AS new_patients,
    CASE WHEN a.cost > 0
         THEN round(CAST((coalesce(o.np, 0.0) * 3500 - a.cost) / a.cost AS DECIMAL(38, 12)), 4)::DOUBLE END AS roi
FROM (SELECT month, sum(all_in_cost) AS cost FROM attributed GROUP BY month) a
LEFT JOIN (SELECT month_label, sum(new_patients_online) AS np FROM outcomes_loaded GROUP BY month_label) o
  ON o.month_label = a.month
