WITH centered AS (
    SELECT *, deaths / poptot AS r, sum(deaths) OVER same_year / sum(poptot) OVER same_year AS m
    FROM covered
    WINDOW same_year AS (PARTITION BY year)
),
spread AS (
    SELECT *, sum(poptot * (r - m) ** 2 - m) OVER same_year / sum(poptot) OVER same_year AS a
    FROM centered
    WINDOW same_year AS (PARTITION BY year)
)
SELECT
    fips, year, deaths, 1e5 * r AS raw_rate,
    if(a > 0, a / (a + m / poptot), 0) AS weight,
    1e5 * (m + weight * (r - m)) AS smoothed_rate
FROM spread
