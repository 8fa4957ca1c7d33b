SELECT race, count(*) AS records, race_label AS label FROM well_coded GROUP BY ALL
