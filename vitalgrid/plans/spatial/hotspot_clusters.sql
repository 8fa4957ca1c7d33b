WITH RECURSIVE hot AS MATERIALIZED (
    SELECT year, fips, deaths, poptot
    FROM covered
    WINDOW same_year AS (PARTITION BY year)
    QUALIFY deaths >= 3
        AND deaths * sum(poptot) OVER same_year > poptot * sum(deaths) OVER same_year
),
reach AS (
    SELECT year, fips, fips AS origin FROM hot
    UNION
    SELECT reach.year, neighbor, origin
    FROM reach JOIN neighbors USING (fips) JOIN hot ON hot.year = reach.year AND hot.fips = neighbor
)
SELECT
    year, fips, deaths, cluster_fips,
    count(*) OVER same_cluster AS cluster_counties,
    (sum(deaths) OVER same_cluster)::BIGINT AS cluster_deaths,
    1e5 * cluster_deaths / sum(poptot) OVER same_cluster AS cluster_rate
FROM hot
JOIN (SELECT year, fips, min(origin) AS cluster_fips FROM reach GROUP BY ALL) USING (year, fips)
WINDOW same_cluster AS (PARTITION BY year, cluster_fips)
