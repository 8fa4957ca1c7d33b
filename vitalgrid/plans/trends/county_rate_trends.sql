SELECT
    fips, count(rate)::INT AS years, avg(rate) AS mean_rate,
    if(years >= 3, covar_pop(rate, year) / var_pop(year), NULL) AS slope,
    if(years >= 3 AND count(DISTINCT rate) > 1, corr(rate, year) ** 2, NULL) AS r_squared
FROM counties LEFT JOIN covered USING (fips)
GROUP BY fips
