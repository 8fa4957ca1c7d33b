WITH coded AS (
    SELECT
        *,
        try_cast(regexp_extract(edu89, '^[0-9]{2}$') AS INT) AS code89,
        try_cast(regexp_extract(edu03, '^[0-9]$') AS INT) AS code03,
        CASE
            WHEN code89 <= 8 THEN 1 WHEN code89 <= 12 THEN 2 WHEN code89 <= 16 THEN 3
            WHEN code89 = 17 THEN 4 WHEN code89 = 99 THEN 5
        END AS level89,
        [1, 2, 2, 3, 3, 3, 4, 4, 5][code03] AS level03
    FROM opioid_deaths
)
SELECT
    state_code, year, count(*) AS deaths,
    count(code89) FILTER (code03 IS NULL) AS only_edu89,
    count(code03) FILTER (code89 IS NULL) AS only_edu03,
    count(code89 + code03) AS both_schemes,
    count(*) FILTER (coalesce(code89, code03) IS NULL) AS missing,
    count(*) - count(education) AS unlabelled,
    count(*) FILTER (level89 <> level03) AS conflicting,
    missing / count(*) AS missing_share
FROM coded
GROUP BY state_code, year
