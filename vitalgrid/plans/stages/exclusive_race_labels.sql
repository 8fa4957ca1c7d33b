SELECT race, hispanic, count(*) AS records, nullif(race_group, 'hispanic') AS label
FROM well_coded
GROUP BY ALL
