WITH rates AS (
    SELECT
        state_code, year, sex, race_group,
        sum(s.deaths)::BIGINT AS deaths, sum(s.persons)::BIGINT AS persons,
        1e5 * sum(s.deaths) / sum(s.persons) AS rate
    FROM strata s
    GROUP BY ALL
)
SELECT rates.*, rates.rate / white.rate AS rate_ratio
FROM rates
LEFT JOIN (FROM rates WHERE race_group = 'white' AND deaths > 0) white USING (state_code, year, sex)
