SELECT line_id, state_abbr, state_fips FROM records JOIN states USING (state_abbr) WHERE is_opioid
