WITH counts AS (
    SELECT
        fips, year, month,
        count(*) FILTER (is_opioid) AS provisional_deaths, monthly.deaths AS final_deaths
    FROM monthly LEFT JOIN provisional_deaths p USING (fips, year, month)
    WHERE year IN (SELECT year FROM provisional_deaths)
    GROUP BY ALL
)
SELECT
    *,
    final_deaths - provisional_deaths AS difference,
    CASE
        WHEN difference = 0 THEN 'equal'
        WHEN final_deaths = 0 THEN 'provisional_only'
        WHEN provisional_deaths = 0 THEN 'final_only'
        ELSE 'differs'
    END AS status
FROM counts
WHERE final_deaths + provisional_deaths > 0
