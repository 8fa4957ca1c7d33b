SELECT
    fips, county, state, year, month, fips_bymonth, yearmonth,
    total AS opioid_death, asian, black, white, hispanic, female, male, na,
    COLUMNS('^(asian|black|hisp|white)_'), COLUMNS('^age_'), COLUMNS('^edu_'),
    state_fips, state_abbr, poptot, total / nullif(poptot, 0) AS death_rate
FROM panel_cells
WHERE drug = 'opioid'
