WITH shares AS (
    SELECT
        state_code, year,
        count(line_id) AS overdose_deaths,
        count(*) FILTER (classes NOT IN ([], ['unspecified'])) AS naming_a_drug,
        naming_a_drug / nullif(overdose_deaths, 0) AS share
    FROM (SELECT * FROM state_codes, data_years) LEFT JOIN overdoses USING (state_code, year)
    GROUP BY state_code, year
)
SELECT
    *,
    (share >= 0.8 AND previous_share >= 0.8 AND abs(share - previous_share) <= 0.1 + 1e-9) IS TRUE
        AS comparable
FROM shares
LEFT JOIN (SELECT state_code, year + 1 AS year, share AS previous_share FROM shares)
    USING (state_code, year)
