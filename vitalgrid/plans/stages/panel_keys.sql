SELECT line_id, printf('%d%04d%02d', fips, year, month)::BIGINT AS fips_bymonth FROM opioid_deaths
