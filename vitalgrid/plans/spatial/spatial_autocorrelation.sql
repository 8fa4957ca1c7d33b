WITH centered AS (SELECT *, rate - avg(rate) OVER (PARTITION BY year) AS z FROM covered),
products AS (
    SELECT i.year, count(*) AS n, sum(i.z * j.z) AS product
    FROM neighbors
    JOIN centered i USING (fips)
    JOIN centered j ON j.fips = neighbor AND j.year = i.year
    WHERE i.fips < j.fips
    GROUP BY ALL
)
SELECT
    year, count(fips) AS counties, coalesce(n, 0) AS pairs,
    if(count(DISTINCT rate) > 1, count(fips) / n * product / sum(z * z), NULL) AS morans_i
FROM data_years LEFT JOIN centered USING (year) LEFT JOIN products USING (year)
GROUP BY year, n, product
