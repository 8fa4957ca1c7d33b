SELECT
    fips, year, month, deaths,
    (sum(deaths) OVER (PARTITION BY fips, year ORDER BY month))::BIGINT AS year_to_date,
    if(count(*) OVER recent = 12, sum(deaths) OVER recent, NULL)::BIGINT AS last_12,
    if(count(*) OVER earlier = 12, sum(deaths) OVER earlier, NULL)::BIGINT AS previous_12,
    (last_12 - previous_12) / nullif(previous_12, 0) AS relative_change
FROM monthly
WINDOW
    recent AS (PARTITION BY fips ORDER BY t RANGE BETWEEN 11 PRECEDING AND CURRENT ROW),
    earlier AS (PARTITION BY fips ORDER BY t RANGE BETWEEN 23 PRECEDING AND 12 PRECEDING)
