SELECT fips, county, state, year, month FROM grid
