-- How many staged campaign-days yield a market from their campaign name.
WITH m AS (
    SELECT CASE
        WHEN contains(lower(campaign_name), 'ky') OR contains(lower(campaign_name), 'louisville')
          OR contains(lower(campaign_name), 'lexington') OR contains(lower(campaign_name), 'oh')
          OR contains(lower(campaign_name), 'columbus') OR contains(lower(campaign_name), 'pickerington')
          OR contains(lower(campaign_name), 'new albany') OR contains(lower(campaign_name), 'co')
          OR contains(lower(campaign_name), 'denver') OR contains(lower(campaign_name), 'tx')
          OR contains(lower(campaign_name), 'austin') OR contains(lower(campaign_name), 'in')
          OR contains(lower(campaign_name), 'indianapolis') THEN 1 ELSE 0 END AS matched
    FROM ads_staged
)
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(coalesce(sum(matched), 0) AS BIGINT) AS matched_rows,
    CASE WHEN count(*) > 0 THEN sum(matched) / count(*) END AS match_rate,
    coalesce(sum(matched), 0) > 0 AS passed, 'warning' AS severity
FROM m
