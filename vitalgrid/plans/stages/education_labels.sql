SELECT edu89, edu03, count(*) AS records, education AS label FROM well_coded GROUP BY ALL
