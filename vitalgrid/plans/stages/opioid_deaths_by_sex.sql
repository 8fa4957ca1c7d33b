SELECT fips, year, month, female, male, na FROM panel_cells WHERE drug = 'opioid' AND total > 0
