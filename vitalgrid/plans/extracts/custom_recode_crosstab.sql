WITH grouped AS (
    SELECT
        *,
        CASE
            WHEN age IN (1, 2, 3) THEN 1
            WHEN sex = 'F' AND age IN (4, 5, 6) THEN 2
            WHEN age IN (9, 10, 11) THEN 3
            WHEN education IN ('edu_8th', 'edu_high') THEN 4
        END AS rule
    FROM opioid_deaths
)
SELECT
    fips, year, month, count(*) AS opioid_death,
    count(*) FILTER (rule = 1) AS child,
    count(*) FILTER (rule = 2) AS woman_15_44,
    count(*) FILTER (rule = 3) AS senior,
    count(*) FILTER (rule = 4) AS no_college
FROM grouped
GROUP BY ALL
