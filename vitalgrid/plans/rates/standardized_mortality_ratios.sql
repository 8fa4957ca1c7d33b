WITH risks AS (
    SELECT *, sum(deaths) OVER nation / sum(persons) OVER nation AS risk
    FROM strata
    WINDOW nation AS (PARTITION BY year, sex, age)
)
SELECT
    fips, year, sum(deaths)::BIGINT AS observed, sum(persons * risk) AS expected,
    observed / nullif(expected, 0) AS ratio
FROM risks
GROUP BY fips, year
