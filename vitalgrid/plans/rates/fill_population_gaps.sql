WITH known AS (
    SELECT DISTINCT fips, year AS known_year, poptot::DOUBLE AS figure
    FROM county_population JOIN states USING (state_abbr) JOIN counties USING (fips)
    WHERE state = state_name AND poptot > 0
),
bracketed AS (
    SELECT
        fips, year, deaths,
        max(known_year) FILTER (known_year <= year) AS y0,
        min(known_year) FILTER (known_year >= year) AS y1,
        arg_max(figure, known_year) FILTER (known_year <= year) AS p0,
        arg_min(figure, known_year) FILTER (known_year >= year) AS p1
    FROM yearly LEFT JOIN known USING (fips)
    GROUP BY fips, year, deaths
)
SELECT
    fips, year,
    if(y0 < y1, (p0 * (y1 - year) + p1 * (year - y0)) / (y1 - y0), coalesce(p0, p1)) AS population,
    CASE
        WHEN y0 = y1 THEN 'given'
        WHEN y0 < y1 THEN 'interpolated'
        WHEN population IS NOT NULL THEN 'nearest'
        ELSE 'missing'
    END AS source,
    deaths,
    1e5 * deaths / population AS filled_rate
FROM bracketed
