SELECT line_id, state_abbr, county_fips FROM records WHERE is_opioid AND county_fips IS NOT NULL
