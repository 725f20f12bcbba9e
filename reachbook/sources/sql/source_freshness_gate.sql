-- Freshness verdict per extraction source from its latest logged run, as of 2026-06-29 18:00 UTC.
WITH latest AS (
    SELECT source, arg_max(seq, seq) AS seq, arg_max(run_at, seq) AS run_at, arg_max(status, seq) AS status
    FROM extract_runs GROUP BY source
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(run_at), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches(trim(run_at), '(Z|[+-]\d{2}:?\d{2})$') THEN trim(run_at)
                                ELSE trim(run_at) || 'Z' END AS TIMESTAMPTZ) END AS ts
    FROM latest
), aged AS (
    SELECT *, (epoch_us(TIMESTAMPTZ '2026-06-29 18:00:00+00') - epoch_us(ts)) / 3600000000.0 AS age_hours,
        CASE WHEN coalesce(trim(status) = 'success', false) = false THEN 'status'
             WHEN ts IS NULL THEN 'unparseable'
             WHEN (epoch_us(TIMESTAMPTZ '2026-06-29 18:00:00+00') - epoch_us(ts)) / 3600000000.0 > 36 THEN 'stale'
             ELSE 'ok' END AS reason
    FROM parsed
)
SELECT source, seq, status, CAST(ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS run_at, age_hours, reason = 'ok' AS passed, reason
FROM aged
