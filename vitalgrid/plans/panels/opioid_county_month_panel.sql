SELECT
    fips, county, state, year, month, fips_bymonth,
    total AS opioid_death, asian, black, white, hispanic,
    COLUMNS('^age_(under|[0-9])'), age_unk AS age_notstated
FROM panel_cells
WHERE drug = 'opioid'
