SELECT
    fips, year, month, count(*) AS overdose_death,
    count(*) FILTER (is_opioid) AS opioid_death, count(*) FILTER (is_benzo) AS benzo_death
FROM overdoses
GROUP BY ALL
