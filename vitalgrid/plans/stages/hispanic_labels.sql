SELECT hispanic, count(*) AS records, if(hispanic <= 5, 'hispanic', NULL) AS label
FROM well_coded
GROUP BY ALL
