WITH pools AS (
    SELECT p.fips, year, count(*) AS n, sum(deaths) AS d, sum(poptot) AS residents
    FROM (FROM neighbors UNION SELECT fips, fips FROM counties) p
    JOIN covered ON covered.fips = neighbor
    GROUP BY ALL
)
SELECT
    fips, year,
    (SELECT count(*) FROM neighbors WHERE neighbors.fips = yearly.fips) AS neighbors,
    coalesce(n, 0) AS pooled_counties,
    coalesce(d, 0)::BIGINT AS pooled_deaths,
    coalesce(residents, 0)::BIGINT AS pooled_population,
    1e5 * d / residents AS pooled_rate,
    rate AS own_rate
FROM yearly LEFT JOIN pools USING (fips, year)
