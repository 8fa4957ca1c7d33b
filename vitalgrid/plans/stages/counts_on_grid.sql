SELECT fips, year, month, deaths AS opioid_death FROM monthly WHERE deaths > 0
