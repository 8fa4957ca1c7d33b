WITH raw AS (
    SELECT
        year, state_abbr, county_text AS county_fips, edu89, edu03, month_text AS month, sex,
        age_text AS age, underlying, race_text AS race, hispanic_text AS hispanic
    FROM records
)
SELECT
    year, field, value, count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY year, field) AS share
FROM (UNPIVOT raw ON COLUMNS(* EXCLUDE (year)) INTO NAME field VALUE value)
GROUP BY year, field, value
