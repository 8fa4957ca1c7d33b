SELECT fips, year, month, deaths AS opioid_death FROM monthly ORDER BY fips, year, month
