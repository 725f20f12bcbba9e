-- The 20 most frequent unmatched cities (by sessions) and campaign names (by cost) per source.
WITH vals AS (
    SELECT 'web' AS source, w.city AS value, CAST(w.sessions AS DOUBLE) AS m FROM web_staged w
    LEFT JOIN web_properties p ON p.property_id = w.property_id WHERE p.market_override IS NULL
    UNION ALL
    SELECT 'ads', campaign_name, cost FROM ads_staged
), unmatched AS (
    SELECT * FROM vals WHERE NOT coalesce(
           contains(lower(value), 'ky') OR contains(lower(value), 'louisville')
        OR contains(lower(value), 'lexington') OR contains(lower(value), 'oh')
        OR contains(lower(value), 'columbus') OR contains(lower(value), 'pickerington')
        OR contains(lower(value), 'new albany') OR contains(lower(value), 'co')
        OR contains(lower(value), 'denver') OR contains(lower(value), 'tx')
        OR contains(lower(value), 'austin') OR contains(lower(value), 'in')
        OR contains(lower(value), 'indianapolis'), false)
), per AS (
    SELECT source, value, CAST(count(*) AS BIGINT) AS rows, coalesce(sum(m), 0.0) AS measure FROM unmatched GROUP BY source, value
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY rows DESC, measure DESC, value ASC NULLS LAST) AS INTEGER) AS rank
    FROM per
)
SELECT source, rank, value, rows, measure FROM ranked WHERE rank <= 20
