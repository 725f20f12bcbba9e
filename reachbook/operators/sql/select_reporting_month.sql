SELECT r.month AS reporting_month, CAST(p.n AS BIGINT) AS distinct_periods
FROM reporting_month r JOIN per_month p ON r.month = p.month
