SELECT file_name, year, count(*) AS records FROM records GROUP BY ALL
