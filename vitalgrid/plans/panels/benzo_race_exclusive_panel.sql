SELECT
    fips, county, state, year, month, fips_bymonth, yearmonth, total AS benzo_death,
    only_asian AS asian, only_black AS black, only_other AS other, only_white AS white,
    hispanic, female, male, na,
    COLUMNS('^(asian|black|hisp|other|white)_'), COLUMNS('^age_'), COLUMNS('^edu_'),
    state_fips, state_abbr, poptot
FROM panel_cells
WHERE drug = 'benzo'
