SELECT line_id, state_code AS state_fips, county_fips, fips
FROM records
WHERE is_opioid AND (reason IS NULL OR reason = 'unknown_county') AND month BETWEEN 1 AND 12
