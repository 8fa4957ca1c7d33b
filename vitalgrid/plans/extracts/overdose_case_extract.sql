SELECT
    line_id, fips, year, month, fips * 1000000 + year * 100 + month AS fips_bymonth, month_name,
    sex_label AS sex, age_label AS age, race_label AS race, hispanic <= 5 AS is_hispanic,
    race_group, race_sex, education, classes AS drug_classes
FROM overdoses
