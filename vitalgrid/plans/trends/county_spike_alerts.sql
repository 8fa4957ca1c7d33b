SELECT
    fips, year, month, deaths,
    (sum(deaths) OVER baseline)::BIGINT AS baseline_deaths,
    (baseline_deaths + 1) / 24 AS expected,
    (deaths - expected) / sqrt(expected) AS score
FROM monthly
WINDOW baseline AS (PARTITION BY fips ORDER BY t RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 24 AND deaths >= 3 AND score > 3
