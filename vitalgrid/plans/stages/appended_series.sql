SELECT
    fips, year, month, opioid_death,
    numbers[list_position(header, 'asian')] AS asian,
    numbers[list_position(header, 'black')] AS black,
    numbers[list_position(header, 'white')] AS white
FROM archive_rows
UNION ALL BY NAME
SELECT fips, year, month, total AS opioid_death, COLUMNS('^edu_')
FROM panel_cells
WHERE drug = 'opioid' AND total > 0
