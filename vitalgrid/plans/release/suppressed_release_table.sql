WITH counts AS (
    SELECT
        fips, year, deaths, rate,
        count(*) FILTER (sex_label = 'female') AS f,
        count(*) FILTER (sex_label = 'male') AS m,
        count(*) FILTER (sex_label = 'na') AS n,
        f BETWEEN 1 AND 9 OR m BETWEEN 1 AND 9 OR n BETWEEN 1 AND 9 AS hide_sexes
    FROM yearly LEFT JOIN opioid_deaths USING (fips, year)
    GROUP BY fips, year, deaths, rate
)
SELECT
    fips, year, deaths BETWEEN 1 AND 9 AS suppressed,
    if(suppressed, NULL, deaths) AS opioid_death,
    if(hide_sexes, NULL, f) AS female,
    if(hide_sexes, NULL, m) AS male,
    if(hide_sexes, NULL, n) AS na,
    if(deaths >= 20, rate, NULL) AS rate
FROM counts
