-- Reporting channel per distinct web channel group, by exact, case-sensitive match.
SELECT channel_group,
    CASE channel_group
        WHEN 'Paid Search' THEN 'paid_search'
        WHEN 'Cross-network' THEN 'paid_search'
        WHEN 'Organic Search' THEN 'organic'
        WHEN 'Direct' THEN 'direct'
        WHEN 'Referral' THEN 'direct'
        ELSE 'other'
    END AS channel,
    CAST(count(*) AS BIGINT) AS row_count
FROM web_traffic GROUP BY channel_group
