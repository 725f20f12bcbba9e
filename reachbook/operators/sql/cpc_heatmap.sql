-- Cost per click per market, campaign type and week, with the change from the previous week.
WITH typed AS (
    SELECT market, period_start, cost, clicks,
        CASE WHEN contains(lower(campaign_name), 'non-brand') OR contains(lower(campaign_name), 'nonbrand')
                  OR contains(lower(campaign_name), 'non brand') THEN 'non_brand'
             WHEN contains(lower(campaign_name), 'brand') THEN 'brand' ELSE 'other' END AS campaign_type
    FROM ads_classified WHERE market <> 'unclassified'
), per AS (
    SELECT market, campaign_type, period_start, strftime(period_start, '%G-W%V') AS period, sum(cost) AS cost,
        CAST(sum(clicks) AS BIGINT) AS clicks
    FROM typed GROUP BY market, campaign_type, period_start
), with_cpc AS (
    SELECT *, CASE WHEN clicks > 0 THEN cost / clicks END AS cpc FROM per
)
SELECT c.market, c.campaign_type, c.period, c.cost, c.clicks, c.cpc,
    CASE WHEN p.cpc <> 0 THEN (c.cpc - p.cpc) / p.cpc END AS wow_change,
    CASE WHEN p.cpc <> 0 AND (c.cpc - p.cpc) / p.cpc > 0 THEN 'up'
         WHEN p.cpc <> 0 AND (c.cpc - p.cpc) / p.cpc < 0 THEN 'down'
         WHEN p.cpc <> 0 AND (c.cpc - p.cpc) / p.cpc = 0 THEN 'flat' END AS direction
FROM with_cpc c
LEFT JOIN with_cpc p ON p.market = c.market AND p.campaign_type = c.campaign_type
    AND p.period_start = c.period_start - INTERVAL 7 DAY
