WITH RECURSIVE routes AS (
    SELECT fips AS recorded, fips AS county_today FROM counties
    UNION ALL
    SELECT old_fips, county_today
    FROM routes JOIN county_changes ON new_fips = recorded
    WHERE old_fips NOT IN (SELECT fips FROM counties)
),
moved AS (
    SELECT county_today AS fips, year, month, recorded
    FROM well_coded JOIN routes ON recorded = well_coded.fips
    WHERE is_opioid
)
SELECT
    fips, year, month,
    count(recorded) AS opioid_death,
    count(*) FILTER (recorded <> fips) AS recovered
FROM grid LEFT JOIN moved USING (fips, year, month)
GROUP BY ALL
