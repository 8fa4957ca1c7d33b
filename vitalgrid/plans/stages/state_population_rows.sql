SELECT DISTINCT state_abbr, state_name AS state, fips, year, poptot
FROM states LEFT JOIN county_population USING (state_abbr)
