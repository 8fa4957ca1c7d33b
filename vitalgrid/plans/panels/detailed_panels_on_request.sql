SELECT
    drug AS drug_class, if(is_exclusive, 'exclusive', 'inclusive') AS race_scheme,
    fips, county, state, year, month, fips_bymonth, yearmonth, total AS deaths,
    if(is_exclusive, only_asian, asian) AS asian,
    if(is_exclusive, only_black, black) AS black,
    if(is_exclusive, only_other, NULL) AS other,
    if(is_exclusive, only_white, white) AS white,
    hispanic, female, male, na,
    COLUMNS('^(asian|black|hisp)_'),
    if(is_exclusive, other_female, NULL) AS other_female,
    if(is_exclusive, other_male, NULL) AS other_male,
    COLUMNS('^white_'), COLUMNS('^age_'), COLUMNS('^edu_'),
    state_fips, state_abbr, poptot, total / nullif(poptot, 0) AS death_rate
FROM panel_cells
JOIN (VALUES ('stimulant', false), ('opioid', true)) requests(drug, is_exclusive) USING (drug)
WHERE drug IN (FROM drug_classes)
