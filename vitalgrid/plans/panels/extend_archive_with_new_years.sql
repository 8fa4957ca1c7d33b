WITH archived AS (
    SELECT DISTINCT ON (fips, year, month) fips, year, month, 'archive' AS source, opioid_death
    FROM archive_rows
    WHERE year NOT IN (FROM data_years)
    ORDER BY file_name DESC, line_no DESC
),
series AS (FROM archived UNION ALL SELECT fips, year, month, 'records', deaths FROM monthly),
figures AS (
    SELECT DISTINCT fips, year, state_name AS state, poptot
    FROM county_population JOIN states USING (state_abbr)
)
SELECT series.*, poptot, opioid_death / nullif(poptot, 0) AS death_rate
FROM series JOIN counties USING (fips) LEFT JOIN figures USING (fips, year, state)
