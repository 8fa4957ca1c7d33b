SELECT fips, county, state, state_fips, state_abbr
FROM counties LEFT JOIN states ON state_name = state
