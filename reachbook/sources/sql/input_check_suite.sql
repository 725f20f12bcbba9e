-- Declared input checks per source, in order, with each source's first failure.
WITH w AS (
    SELECT CASE WHEN p.market_override IS NULL THEN 'web_main' ELSE 'web_secondary' END AS source, s.date
    FROM web_staged s LEFT JOIN web_properties p ON p.property_id = s.property_id
), web_sources(source) AS (VALUES ('web_main'), ('web_secondary')),
wstats AS (
    SELECT v.source, count(w.source) AS n, count(DISTINCT w.date) AS days, min(w.date) AS first_day,
        max(w.date) AS last_day, count_if(w.source IS NOT NULL AND w.date IS NULL) AS null_dates
    FROM web_sources v LEFT JOIN w ON w.source = v.source GROUP BY v.source
), wgaps AS (
    SELECT *, CASE WHEN days >= 2 THEN date_diff('day', first_day, last_day) + 1 - days ELSE 0 END AS gaps FROM wstats
), astats AS (
    SELECT count_if(cost < 0) AS neg_cost, count_if(conversions < 0) AS neg_conv,
        avg(CASE WHEN
               contains(lower(campaign_name), 'ky') OR contains(lower(campaign_name), 'louisville')
            OR contains(lower(campaign_name), 'lexington') OR contains(lower(campaign_name), 'oh')
            OR contains(lower(campaign_name), 'columbus') OR contains(lower(campaign_name), 'pickerington')
            OR contains(lower(campaign_name), 'new albany') OR contains(lower(campaign_name), 'co')
            OR contains(lower(campaign_name), 'denver') OR contains(lower(campaign_name), 'tx')
            OR contains(lower(campaign_name), 'austin') OR contains(lower(campaign_name), 'in')
            OR contains(lower(campaign_name), 'indianapolis') THEN 1.0 ELSE 0.0 END) AS match_rate
    FROM ads_staged
), ostats AS (
    SELECT count_if(new_patients_online < 0) AS neg_np,
        count(DISTINCT CASE WHEN market IS NOT NULL
                             AND market NOT IN ('kentucky', 'ohio', 'colorado', 'texas', 'indiana', 'minnesota')
                            THEN market END) AS outside
    FROM outcomes_loaded
), results AS (
    SELECT 'web_main' AS source, 1 AS seq, 'columns_present' AS name, true AS passed, 'error' AS severity, 0.0 AS observed
    UNION ALL SELECT 'web_main', 2, 'row_count_min', n >= 100, 'error', n FROM wgaps WHERE source = 'web_main'
    UNION ALL SELECT 'web_main', 3, 'date_continuity', gaps = 0, 'warning', gaps FROM wgaps WHERE source = 'web_main'
    UNION ALL SELECT 'web_main', 4, 'no_null_dates', null_dates = 0, 'error', null_dates FROM wgaps WHERE source = 'web_main'
    UNION ALL SELECT 'web_secondary', 1, 'columns_present', true, 'error', 0.0
    UNION ALL SELECT 'web_secondary', 2, 'row_count_min', n >= 20, 'error', n FROM wgaps WHERE source = 'web_secondary'
    UNION ALL SELECT 'web_secondary', 3, 'date_continuity', gaps = 0, 'warning', gaps FROM wgaps WHERE source = 'web_secondary'
    UNION ALL SELECT 'ads', 1, 'columns_present', true, 'error', 0.0
    UNION ALL SELECT 'ads', 2, 'cost_non_negative', neg_cost = 0, 'error', neg_cost FROM astats
    UNION ALL SELECT 'ads', 3, 'conversions_non_negative', neg_conv = 0, 'error', neg_conv FROM astats
    UNION ALL SELECT 'ads', 4, 'market_extractable', coalesce(match_rate > 0, false), 'warning', match_rate FROM astats
    UNION ALL SELECT 'outcomes', 1, 'columns_present', true, 'error', 0.0
    UNION ALL SELECT 'outcomes', 2, 'new_patients_non_negative', neg_np = 0, 'error', neg_np FROM ostats
    UNION ALL SELECT 'outcomes', 3, 'market_in_allowlist', outside = 0, 'warning', outside FROM ostats
)
SELECT 'ingestion' AS stage, source, CAST(seq AS INTEGER) AS seq, name, passed, severity, CAST(observed AS DOUBLE) AS observed,
    coalesce(seq = min(CASE WHEN NOT passed THEN seq END) OVER (PARTITION BY source), false) AS first_failure
FROM results
