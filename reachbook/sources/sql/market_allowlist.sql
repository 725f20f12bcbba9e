-- Reported outcome markets outside the configured markets (minnesota is planned, so allowed).
SELECT market, CAST(count(*) AS BIGINT) AS rows FROM outcomes_loaded
WHERE market IS NOT NULL AND market NOT IN ('kentucky', 'ohio', 'colorado', 'texas', 'indiana', 'minnesota')
GROUP BY market
