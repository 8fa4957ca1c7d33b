SELECT race, hispanic, sex, count(*) AS records, race_sex AS label FROM well_coded GROUP BY ALL
