WITH deliveries AS (
    SELECT year, min(loaded_at) AS first_at, count(DISTINCT loaded_at) > 1 AS replaced
    FROM record_file_lines
    GROUP BY year
)
SELECT
    fips, year, month,
    count(*) FILTER (loaded_at = first_at) AS first_deaths,
    count(line_id) AS opioid_death,
    replaced
FROM grid JOIN deliveries USING (year) LEFT JOIN opioid_deaths USING (fips, year, month)
GROUP BY ALL
