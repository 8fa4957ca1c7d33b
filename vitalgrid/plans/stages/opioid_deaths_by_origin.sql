SELECT fips, year, month, hispanic FROM panel_cells WHERE drug = 'opioid' AND total > 0
