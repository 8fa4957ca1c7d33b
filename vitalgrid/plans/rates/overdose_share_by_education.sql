WITH working_age AS (
    SELECT *, avg(is_overdose::INT) OVER (PARTITION BY year, sex_label, age) AS usual_share
    FROM deaths
    WHERE age BETWEEN 5 AND 8
)
SELECT
    year, sex_label AS sex, coalesce(education, 'none') AS education,
    count(*) AS all_deaths,
    count(*) FILTER (is_overdose) AS overdose_deaths,
    count(*) FILTER (is_opioid) AS opioid_deaths,
    overdose_deaths / all_deaths AS overdose_share,
    sum(usual_share) AS expected_overdoses,
    overdose_deaths / nullif(expected_overdoses, 0) AS mortality_ratio
FROM working_age
GROUP BY year, sex_label, education
