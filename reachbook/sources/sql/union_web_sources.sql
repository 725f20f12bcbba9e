-- All three landed web paths stacked as a bag, tagged by landing path.
SELECT 'staged' AS landing, property_id, date, channel_group, city, source, medium, sessions, users, conversions, event_count
FROM web_staged
UNION ALL
SELECT 'report_api', property_id, date, channel_group, city, source, medium, sessions, users, conversions, event_count
FROM web_flattened
UNION ALL
SELECT 'export', property_id, date, channel_group, city, source, medium, sessions, users, conversions, event_count
FROM web_conformed
