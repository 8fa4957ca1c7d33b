WITH county_periods AS (
    SELECT
        c.state_code, c.year, period::INT AS month, if(poptot > 0, poptot, NULL) AS residents,
        count(line_id) AS n,
        count(*) FILTER (is_overdose) AS overdose,
        count(*) FILTER (is_opioid) AS opioid,
        count(*) FILTER (is_benzo) AS benzo
    FROM county_years c
    CROSS JOIN range(13) periods(period)
    LEFT JOIN deaths d ON d.fips = c.fips AND d.year = c.year AND period IN (0, d.month)
    GROUP BY c.state_code, c.fips, c.year, period, poptot
)
SELECT
    coalesce(state_code, -1) AS state_code, year, month,
    sum(n)::BIGINT AS all_deaths,
    sum(overdose)::BIGINT AS overdose_deaths,
    sum(opioid)::BIGINT AS opioid_deaths,
    sum(benzo)::BIGINT AS benzo_deaths,
    sum(residents)::BIGINT AS population,
    1e5 * sum(opioid) FILTER (residents IS NOT NULL) / sum(residents) AS rate
FROM county_periods
GROUP BY GROUPING SETS ((state_code, year, month), (year, month))
