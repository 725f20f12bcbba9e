SELECT period, round(CAST(sum(media_spend) AS DECIMAL(38, 12)), 2)::DOUBLE AS media_spend,
    CAST(trunc(sum(leads)) AS BIGINT) AS leads
FROM attributed GROUP BY period
