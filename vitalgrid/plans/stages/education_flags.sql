SELECT
    line_id, edu89, edu03,
    edu89 NOT SIMILAR TO '[0-9]{2}' AND edu03 NOT SIMILAR TO '[0-9]' AS missing_education
FROM opioid_deaths
