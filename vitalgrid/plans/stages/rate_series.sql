SELECT fips, year, month, deaths / nullif(poptot, 0) AS death_rate FROM monthly
