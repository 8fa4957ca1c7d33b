WITH RECURSIVE routes AS (
    SELECT fips, fips AS current_fips, 0 AS changes FROM counties
    UNION ALL
    SELECT old_fips, current_fips, changes + 1
    FROM routes JOIN county_changes ON new_fips = routes.fips
    WHERE old_fips NOT IN (SELECT c.fips FROM counties c)
)
SELECT
    fips AS recorded_fips, year, count(*) AS deaths,
    CASE sign(changes) WHEN 0 THEN 'listed' WHEN 1 THEN 'recovered' ELSE 'unresolved' END AS status,
    current_fips, changes
FROM records LEFT JOIN routes USING (fips)
WHERE is_opioid AND (reason IS NULL OR reason = 'unknown_county') AND month BETWEEN 1 AND 12
GROUP BY ALL
