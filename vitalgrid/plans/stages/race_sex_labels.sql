SELECT race, hispanic, sex, count(*) AS records, if(race_group = 'other', NULL, race_sex) AS label
FROM well_coded
GROUP BY ALL
