SELECT channel, month, round(CAST(sum(online_nps_attributed) AS DECIMAL(38, 12)), 1)::DOUBLE AS new_patients
FROM attributed GROUP BY channel, month
