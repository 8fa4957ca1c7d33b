SELECT
    year,
    CASE
        WHEN poptot >= 250000 THEN 'metro' WHEN poptot >= 50000 THEN 'large'
        WHEN poptot >= 10000 THEN 'medium' WHEN poptot > 0 THEN 'small' ELSE 'unknown'
    END AS size_class,
    count(*) AS counties,
    count(*) FILTER (yearly.deaths > 0) AS counties_with_deaths,
    sum(yearly.deaths)::BIGINT AS deaths,
    (sum(poptot) FILTER (poptot > 0))::BIGINT AS population,
    1e5 * sum(yearly.deaths) / population AS rate
FROM yearly
GROUP BY year, size_class
