SELECT
    fips, year, deaths, poptot AS population, rate,
    s * if(d = 0, 0, d * (1 - 1 / (9 * d) - 1.96 / (3 * sqrt(d))) ** 3) AS rate_low,
    s * e * (1 - 1 / (9 * e) + 1.96 / (3 * sqrt(e))) ** 3 AS rate_high,
    deaths < 20 AS unreliable
FROM (SELECT *, deaths AS d, deaths + 1 AS e, if(poptot > 0, 1e5 / poptot, NULL) AS s FROM yearly)
