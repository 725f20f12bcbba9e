-- Landed web rows from report payloads (flattened by position) and from exports (renamed,
-- lenient numbers): shared common table expressions.
payloads AS (SELECT DISTINCT property_id, pulled_at, body FROM web_payloads),
payloads_ok AS (SELECT * FROM payloads WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'),
payload_rows AS (
    SELECT property_id, pulled_at, unnest(CAST(json_extract(body, '$.rows') AS JSON[])) AS row FROM payloads_ok
),
payload_values AS (
    SELECT property_id, pulled_at,
        json_extract_string(row, '$.dimensionValues[0].value') AS d0,
        json_extract_string(row, '$.dimensionValues[1].value') AS d1,
        json_extract_string(row, '$.dimensionValues[2].value') AS d2,
        json_extract_string(row, '$.dimensionValues[3].value') AS d3,
        json_extract_string(row, '$.dimensionValues[4].value') AS d4,
        trim(json_extract_string(row, '$.metricValues[0].value')) AS m0,
        trim(json_extract_string(row, '$.metricValues[1].value')) AS m1,
        trim(json_extract_string(row, '$.metricValues[2].value')) AS m2,
        trim(json_extract_string(row, '$.metricValues[3].value')) AS m3
    FROM payload_rows
),
web_flattened AS (
    SELECT property_id, pulled_at,
        CASE WHEN regexp_full_match(d0, '[0-9]{8}') THEN TRY_CAST(TRY_STRPTIME(d0, '%Y%m%d') AS DATE) END AS date,
        coalesce(d1, '') AS channel_group, coalesce(d2, '') AS city, coalesce(d3, '') AS source, coalesce(d4, '') AS medium,
        CAST(trunc(CASE WHEN regexp_full_match(m0, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(m0 AS DOUBLE) ELSE 0 END) AS BIGINT) AS sessions,
        CAST(trunc(CASE WHEN regexp_full_match(m1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(m1 AS DOUBLE) ELSE 0 END) AS BIGINT) AS users,
        CASE WHEN regexp_full_match(m2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(m2 AS DOUBLE) ELSE 0.0 END AS conversions,
        CAST(trunc(CASE WHEN regexp_full_match(m3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(m3 AS DOUBLE) ELSE 0 END) AS BIGINT) AS event_count
    FROM payload_values
),
web_conformed AS (
    SELECT property_id,
        CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN TRY_CAST(strptime(date, '%Y%m%d') AS DATE) END AS date,
        sessionDefaultChannelGroup AS channel_group, city,
        sessionSource AS source, sessionMedium AS medium,
        CAST(trunc(CASE WHEN regexp_full_match(trim(sessions), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        THEN CAST(trim(sessions) AS DOUBLE) ELSE 0 END) AS BIGINT) AS sessions,
        CAST(trunc(CASE WHEN regexp_full_match(trim(coalesce(totalUsers, activeUsers)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        THEN CAST(trim(coalesce(totalUsers, activeUsers)) AS DOUBLE) ELSE 0 END) AS BIGINT) AS users,
        CASE WHEN regexp_full_match(trim(keyEvents), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(trim(keyEvents) AS DOUBLE) ELSE 0.0 END AS conversions,
        CAST(trunc(CASE WHEN regexp_full_match(trim(eventCount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        THEN CAST(trim(eventCount) AS DOUBLE) ELSE 0 END) AS BIGINT) AS event_count
    FROM web_exports
)
