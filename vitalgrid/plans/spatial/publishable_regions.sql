WITH RECURSIVE latest AS MATERIALIZED (
    SELECT fips, count(line_id) AS deaths
    FROM counties
    LEFT JOIN (FROM opioid_deaths WHERE year = (SELECT max(year) FROM data_years)) USING (fips)
    GROUP BY fips
),
walks AS (
    SELECT fips, fips AS anchor, 0 AS steps FROM latest WHERE deaths >= 10
    UNION
    SELECT neighbor, anchor, steps + 1
    FROM walks JOIN neighbors USING (fips)
    WHERE floor(neighbor / 1000) = floor(anchor / 1000)
        AND steps < (SELECT max(n) FROM (SELECT count(*) AS n FROM listed GROUP BY state_code))
),
nearest AS (SELECT DISTINCT ON (fips) * FROM walks ORDER BY steps, anchor)
SELECT
    fips, deaths, anchor AS anchor_fips, steps AS hops,
    nullif(count(anchor) OVER region, 0) AS region_counties,
    if(anchor IS NULL, NULL, sum(deaths) OVER region)::BIGINT AS region_deaths
FROM latest LEFT JOIN nearest USING (fips)
WINDOW region AS (PARTITION BY anchor)
