SELECT printf('%d%02d', year, month)::INT AS yearmonth, count(*) AS opioid_death
FROM opioid_deaths
GROUP BY ALL
