WITH described AS (
    SELECT
        printf('%04d', year) AS year, sex_label AS sex, race_group,
        coalesce(age_label, 'none') AS age, coalesce(education, 'none') AS education
    FROM opioid_deaths
)
SELECT
    coalesce(year, 'all') AS year, coalesce(sex, 'all') AS sex,
    coalesce(race_group, 'all') AS race_group, coalesce(age, 'all') AS age,
    coalesce(education, 'all') AS education, count(*) AS deaths
FROM described
GROUP BY CUBE (year, sex, race_group, age, education)
HAVING count(*) > 0
