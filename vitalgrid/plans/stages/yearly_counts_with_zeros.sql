SELECT fips, year, deaths AS opioid_death FROM yearly
