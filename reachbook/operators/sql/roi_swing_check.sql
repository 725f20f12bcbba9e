-- Months whose ROI moved more than 50% from the month before among the fact's months.
WITH t AS (
    SELECT a.month,
        CASE WHEN a.cost > 0
             THEN round(CAST((coalesce(o.np, 0.0) * 3500 - a.cost) / a.cost AS DECIMAL(38, 12)), 4)::DOUBLE END AS roi
    FROM (SELECT month, sum(all_in_cost) AS cost FROM attributed GROUP BY month) a
    LEFT JOIN (SELECT month_label, sum(new_patients_online) AS np FROM outcomes_loaded GROUP BY month_label) o
      ON o.month_label = a.month
), l AS (SELECT month, roi, lag(roi) OVER (ORDER BY month) AS previous_roi FROM t)
SELECT month, roi, previous_roi,
    CASE WHEN roi IS NOT NULL AND previous_roi IS NOT NULL AND previous_roi <> 0
         THEN (roi - previous_roi) / abs(previous_roi) END AS change,
    coalesce((roi - previous_roi) / abs(previous_roi) > 0.5 OR (roi - previous_roi) / abs(previous_roi) < -0.5, false)
        AND previous_roi <> 0 AS flagged,
    'warning' AS severity
FROM l
