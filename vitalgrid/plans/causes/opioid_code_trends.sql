WITH involved AS (
    SELECT state_code, year, icdcode, count(*) OVER (PARTITION BY line_id) AS kinds
    FROM opioid_deaths JOIN opioid_codes ON contains(contributing, icdcode)
),
counts AS (
    SELECT
        state_code, year, icdcode,
        count(kinds) AS deaths, count(*) FILTER (kinds = 1) AS sole_deaths
    FROM (SELECT * FROM state_codes, data_years, opioid_codes)
    LEFT JOIN involved USING (state_code, year, icdcode)
    GROUP BY ALL
)
SELECT counts.*, counts.deaths / total AS share, counts.deaths - earlier.deaths AS change
FROM counts
LEFT JOIN (SELECT state_code, year, count(*) AS total FROM opioid_deaths GROUP BY ALL)
    USING (state_code, year)
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM counts) earlier
    USING (state_code, year, icdcode)
