SELECT fips, year, month, asian, black, white FROM panel_cells WHERE drug = 'opioid' AND total > 0
