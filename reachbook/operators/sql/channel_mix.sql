SELECT market, channel, leads, new_patients,
    CASE WHEN sum(leads) OVER (PARTITION BY market) > 0 THEN leads / sum(leads) OVER (PARTITION BY market) END
        AS lead_share,
    CASE WHEN sum(new_patients) OVER (PARTITION BY market) > 0
         THEN new_patients / sum(new_patients) OVER (PARTITION BY market) END AS np_share
FROM (
    SELECT market, channel, sum(leads) AS leads, sum(online_nps_attributed) AS new_patients
    FROM reporting GROUP BY market, channel
)
