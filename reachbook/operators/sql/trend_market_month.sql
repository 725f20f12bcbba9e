SELECT market, month_label AS month, arg_max(new_patients_online, row_seq) AS new_patients
FROM outcomes_loaded GROUP BY market, month_label
