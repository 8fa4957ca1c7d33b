WITH differences AS (
    SELECT year, sum(abs(i.deaths::HUGEINT * j.poptot - j.deaths::HUGEINT * i.poptot)) / 2 AS gap
    FROM covered i JOIN covered j USING (year)
    GROUP BY year
),
ranked AS (
    SELECT
        *,
        row_number() OVER largest_first AS taken,
        2 * sum(deaths) OVER largest_first >= sum(deaths) OVER (PARTITION BY year) AS has_half
    FROM covered
    WINDOW largest_first AS (PARTITION BY year ORDER BY deaths DESC, fips)
)
SELECT
    year, count(*) AS counties, sum(ranked.deaths)::BIGINT AS deaths,
    gap / nullif(sum(ranked.deaths) * sum(poptot), 0) AS gini,
    min(taken) FILTER (has_half AND ranked.deaths > 0) AS counties_for_half
FROM ranked JOIN differences USING (year)
GROUP BY year, gap
