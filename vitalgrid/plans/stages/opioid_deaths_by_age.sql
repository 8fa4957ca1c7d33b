SELECT fips, year, month, COLUMNS('^age_') FROM panel_cells WHERE drug = 'opioid' AND total > 0
