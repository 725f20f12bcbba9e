-- Every unmatched city and campaign name, compared with every market token of five letters or more.
WITH vals AS (
    SELECT 'web' AS source, w.city AS value FROM web_staged w
    LEFT JOIN web_properties p ON p.property_id = w.property_id WHERE p.market_override IS NULL
    UNION ALL
    SELECT 'ads', campaign_name FROM ads_staged
), unmatched AS (
    SELECT source, value, count(*) AS rows FROM vals
    WHERE NOT coalesce(regexp_matches(lower(value),
        'ky|louisville|lexington|oh|columbus|pickerington|new albany|co|denver|tx|austin|in|indianapolis'), false)
    GROUP BY source, value
), tokens(priority, market, token) AS (
    VALUES (1, 'kentucky', 'louisville'), (2, 'kentucky', 'lexington'), (3, 'ohio', 'columbus'), (4, 'ohio', 'pickerington'),
           (5, 'ohio', 'new albany'), (6, 'colorado', 'denver'), (7, 'texas', 'austin'), (8, 'indiana', 'indianapolis')
), split AS (
    SELECT source, value, regexp_extract_all(lower(value), '[\p{L}\p{Nd}]+') AS words FROM unmatched
), runs AS (
    SELECT source, value, unnest(words) AS written FROM split
    UNION
    SELECT source, value, unnest([words[i] || ' ' || words[i + 1] for i in range(1, len(words))]) FROM split
), near AS (
    SELECT *, levenshtein(written, token) AS edits FROM runs, tokens WHERE levenshtein(written, token) * 4 <= length(token)
), best AS (
    SELECT * FROM near
    QUALIFY row_number() OVER (PARTITION BY source, value ORDER BY edits / length(token), priority, written) = 1
)
SELECT u.source, u.value, CAST(u.rows AS BIGINT) AS rows, b.market, b.token, b.written, CAST(b.edits AS INTEGER) AS edits
FROM unmatched u LEFT JOIN best b ON b.source = u.source AND b.value = u.value
