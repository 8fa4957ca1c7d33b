SELECT fips, year, month, deaths, poptot FROM monthly
