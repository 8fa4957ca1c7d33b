SELECT
    fips, year,
    count(*) FILTER (is_opioid AND NOT is_benzo) AS opioid_only,
    count(*) FILTER (is_benzo AND NOT is_opioid) AS benzo_only,
    count(*) FILTER (is_opioid AND is_benzo) AS both_drugs,
    count(*) FILTER (NOT is_opioid AND NOT is_benzo) AS neither_drug,
    avg(is_benzo::INT) FILTER (is_opioid) AS benzo_share_of_opioid
FROM county_years LEFT JOIN overdoses USING (fips, year)
GROUP BY ALL
