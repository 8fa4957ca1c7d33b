SELECT fips, year, month, COLUMNS('^edu_') FROM panel_cells WHERE drug = 'opioid' AND total > 0
