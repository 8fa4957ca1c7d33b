SELECT fips, year, month, COLUMNS('^(asian|black|hisp|white)_')
FROM panel_cells
WHERE drug = 'opioid' AND total > 0
