SELECT age, count(*) AS records, age_label AS label FROM well_coded GROUP BY ALL
