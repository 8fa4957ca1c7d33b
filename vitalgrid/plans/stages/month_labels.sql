SELECT month, count(*) AS records, month_name AS label FROM well_coded GROUP BY ALL
