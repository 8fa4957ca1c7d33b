SELECT fips, year, month, count(*) AS opioid_death FROM opioid_deaths GROUP BY ALL
