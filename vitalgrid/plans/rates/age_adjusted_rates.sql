WITH bands AS (
    SELECT
        state_code, year, sum(deaths) AS d, sum(persons) AS p,
        sum(sum(persons)) OVER (PARTITION BY age) / sum(sum(persons)) OVER () AS w
    FROM strata
    GROUP BY state_code, year, age
)
SELECT
    state_code, year, sum(d)::BIGINT AS deaths, sum(p)::BIGINT AS persons,
    1e5 * sum(d) / sum(p) AS crude_rate,
    1e5 * sum(w * d / p) AS adjusted_rate,
    1e5 * sqrt(sum(w * w * d / (p * p))) AS standard_error
FROM bands
GROUP BY ALL
