WITH arrivals AS (
    SELECT
        icdcode, fips, count(*) AS deaths, min(year * 100 + month) AS first_yearmonth,
        min(year * 12 + month) - min(min(year * 12 + month)) OVER (PARTITION BY icdcode)
            AS months_behind
    FROM opioid_deaths JOIN opioid_codes ON contains(contributing, icdcode)
    GROUP BY icdcode, fips
)
SELECT
    *,
    (
        SELECT count(*)
        FROM neighbors JOIN arrivals other ON other.fips = neighbor
        WHERE neighbors.fips = own.fips
            AND other.icdcode = own.icdcode
            AND other.first_yearmonth < own.first_yearmonth
    ) AS earlier_neighbors
FROM arrivals own
