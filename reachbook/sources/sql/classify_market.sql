-- Market per distinct web city and ad campaign name: first market, in priority order, with a token
-- inside the value, ignoring case.
SELECT kind, value,
    CASE
        WHEN contains(lower(value), 'ky') OR contains(lower(value), 'louisville')
          OR contains(lower(value), 'lexington') THEN 'kentucky'
        WHEN contains(lower(value), 'oh') OR contains(lower(value), 'columbus')
          OR contains(lower(value), 'pickerington') OR contains(lower(value), 'new albany') THEN 'ohio'
        WHEN contains(lower(value), 'co') OR contains(lower(value), 'denver') THEN 'colorado'
        WHEN contains(lower(value), 'tx') OR contains(lower(value), 'austin') THEN 'texas'
        WHEN contains(lower(value), 'in') OR contains(lower(value), 'indianapolis') THEN 'indiana'
        ELSE 'unclassified'
    END AS market,
    CAST(count(*) AS BIGINT) AS row_count
FROM (
    SELECT 'web' AS kind, city AS value FROM web_traffic
    UNION ALL
    SELECT 'ads' AS kind, campaign.name AS value FROM ad_performance
)
GROUP BY kind, value
