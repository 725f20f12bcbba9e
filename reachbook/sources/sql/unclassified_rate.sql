-- Share of staged rows without a market: web rows of unpinned properties by city, ad rows by campaign name.
WITH vals AS (
    SELECT 'web' AS source, w.city AS value FROM web_staged w
    LEFT JOIN web_properties p ON p.property_id = w.property_id WHERE p.market_override IS NULL
    UNION ALL
    SELECT 'ads', campaign_name FROM ads_staged
), flagged AS (
    SELECT source, CASE
        WHEN contains(lower(value), 'ky') OR contains(lower(value), 'louisville')
          OR contains(lower(value), 'lexington') OR contains(lower(value), 'oh')
          OR contains(lower(value), 'columbus') OR contains(lower(value), 'pickerington')
          OR contains(lower(value), 'new albany') OR contains(lower(value), 'co')
          OR contains(lower(value), 'denver') OR contains(lower(value), 'tx')
          OR contains(lower(value), 'austin') OR contains(lower(value), 'in')
          OR contains(lower(value), 'indianapolis') THEN 0 ELSE 1 END AS miss
    FROM vals
), sources(source) AS (VALUES ('web'), ('ads'))
SELECT s.source, CAST(count(f.miss) AS BIGINT) AS rows, CAST(coalesce(sum(f.miss), 0) AS BIGINT) AS unclassified_rows,
    CASE WHEN count(f.miss) > 0 THEN sum(f.miss) / count(f.miss) END AS rate,
    count(f.miss) = 0 OR sum(f.miss) / count(f.miss) <= 0.05 AS passed, 'warning' AS severity
FROM sources s LEFT JOIN flagged f ON f.source = s.source
GROUP BY s.source
