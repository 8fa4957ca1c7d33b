WITH premature AS (
    SELECT *, 75 - [0.5, 3, 10, 20, 30, 40, 50, 60, 70][age]::DOUBLE AS lost
    FROM deaths
    WHERE age BETWEEN 1 AND 9
)
SELECT
    state_code, year,
    count(*) FILTER (is_opioid) AS opioid_deaths,
    sum(if(is_opioid, lost, 0)) AS opioid_years_lost,
    coalesce(sum(lost), 0) AS all_years_lost,
    opioid_years_lost / sum(lost) AS opioid_share
FROM (SELECT * FROM state_codes, data_years) LEFT JOIN premature USING (state_code, year)
GROUP BY state_code, year
