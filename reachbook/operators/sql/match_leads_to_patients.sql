-- Each patient with the best fitting lead, by comparing all leads that share an identifier.
WITH lead_keys AS (
    SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS lead_day,
        nullif(regexp_replace(click_id, '^\s+|\s+$', '', 'g'), '') AS c,
        CASE WHEN contains(email, '@') THEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) END AS e,
        regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^1([0-9]{10})$', '\1') AS p
    FROM ad_leads
), patient_keys AS (
    SELECT *,
        nullif(regexp_replace(click_id, '^\s+|\s+$', '', 'g'), '') AS c,
        CASE WHEN contains(email, '@') THEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) END AS e,
        regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^1([0-9]{10})$', '\1') AS p
    FROM patient_intakes
), fits AS (
    SELECT patient_id, l.*, 1 AS rank FROM patient_keys t JOIN lead_keys l ON t.c = l.c AND l.lead_day <= t.intake_date
    UNION ALL
    SELECT patient_id, l.*, 2 FROM patient_keys t JOIN lead_keys l ON t.e = l.e AND l.lead_day <= t.intake_date
    UNION ALL
    SELECT patient_id, l.*, 3 FROM patient_keys t JOIN lead_keys l ON t.p = l.p AND l.lead_day <= t.intake_date
    WHERE length(t.p) = 10 AND replace(t.p, t.p[1], '') <> ''
), best AS (
    SELECT * FROM fits
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY rank, created_at DESC, lead_id DESC) = 1
)
SELECT t.patient_id, t.intake_date, lower(regexp_replace(t.market, '^\s+|\s+$', '', 'g')) AS market,
    b.lead_id, b.customer_id, b.campaign_id,
    CASE b.rank WHEN 1 THEN 'click_id' WHEN 2 THEN 'email' WHEN 3 THEN 'phone' END AS matched_by,
    CAST(t.intake_date - b.lead_day AS INTEGER) AS days_to_intake
FROM patient_intakes t LEFT JOIN best b ON b.patient_id = t.patient_id
