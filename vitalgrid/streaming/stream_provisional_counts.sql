SELECT
    fips, year, month, count(*) AS all_deaths,
    count(*) FILTER (is_overdose) AS overdose_deaths, count(*) FILTER (is_opioid) AS opioid_deaths
FROM provisional_deaths
GROUP BY ALL
