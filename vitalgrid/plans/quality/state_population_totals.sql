SELECT
    state_abbr, year, state_name, state_fips,
    count(fips) AS county_rows,
    count(fips) - count(poptot) AS rows_without_figure,
    sum(poptot)::BIGINT AS poptot
FROM states LEFT JOIN (SELECT DISTINCT * FROM county_population) USING (state_abbr)
GROUP BY ALL
