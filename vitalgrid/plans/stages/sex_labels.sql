SELECT sex, count(*) AS records, sex_label AS label FROM well_coded GROUP BY ALL
