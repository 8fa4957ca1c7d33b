SELECT
    line_id, year, state_abbr, county_fips, edu89, edu03, month, sex, age,
    underlying, contributing, race, hispanic
FROM records
