SELECT
    fips, year, month, county, state,
    count(*) FILTER (is_opioid) AS opioid_death, count(*) FILTER (is_benzo) AS benzo_death
FROM grid LEFT JOIN overdoses USING (fips, year, month)
GROUP BY ALL
