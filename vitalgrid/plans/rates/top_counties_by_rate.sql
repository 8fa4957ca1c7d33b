WITH pooled AS (
    SELECT state_code, fips, county, sum(deaths) AS d, sum(poptot) AS p
    FROM covered
    WHERE year IN (SELECT year FROM data_years ORDER BY year DESC LIMIT 5)
    GROUP BY ALL
    HAVING sum(deaths) >= 10
)
SELECT
    state_code, count(*)::INT AS position, own.fips, own.county,
    own.d::BIGINT AS deaths, own.p::BIGINT AS person_years, 1e5 * own.d / own.p AS rate
FROM pooled own JOIN pooled rival USING (state_code)
WHERE (rival.d * own.p, rival.d, own.fips) >= (own.d * rival.p, own.d, rival.fips)
GROUP BY ALL
HAVING count(*) <= 5
