SELECT
    min(line_id) AS first_line_id, max(line_id) AS last_line_id, year,
    count(*) AS copies,
    count(DISTINCT file_name) AS files,
    if(bool_and(is_opioid AND reason IS NULL), count(*) - 1, 0) AS extra_opioid_deaths
FROM records
GROUP BY year, line
HAVING count(*) > 1
