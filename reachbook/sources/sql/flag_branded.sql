-- Branded flag per distinct campaign name: the name contains 'brand' in any case.
SELECT campaign.name AS campaign_name,
    coalesce(contains(lower(campaign.name), 'brand'), false) AS is_branded,
    CAST(count(*) AS BIGINT) AS row_count
FROM ad_performance GROUP BY campaign.name
