SELECT
    line_id, county_text AS county_fips_text, month_text, age_text, race_text, hispanic_text,
    county_fips, month, age, race, hispanic
FROM records
