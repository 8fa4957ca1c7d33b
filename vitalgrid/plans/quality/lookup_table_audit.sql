WITH filed AS (
    SELECT fips, year, state_abbr AS abbr, poptot AS figure, count(*) AS copies
    FROM county_population
    GROUP BY ALL
),
findings AS (
    SELECT
        fips, year,
        unnest([
            if(replace(coalesce(county, ''), ' ', '') = '', 'no_county_name', NULL),
            if(state_abbr IS NULL, 'unknown_state_name', NULL),
            if(state_fips <> state_code, 'state_code_mismatch', NULL),
            if(copies IS NULL, 'no_population_row', NULL),
            if(copies > 1, 'repeated_population_row', NULL),
            if(copies > 0 AND state_abbr IS NOT NULL AND abbr IS DISTINCT FROM state_abbr,
                'wrong_population_state', NULL),
            if(copies > 0 AND coalesce(figure, 0) <= 0, 'unusable_population', NULL)
        ]) AS problem,
        deaths AS opioid_deaths
    FROM yearly LEFT JOIN filed USING (fips, year)
)
SELECT * FROM findings WHERE problem IS NOT NULL
