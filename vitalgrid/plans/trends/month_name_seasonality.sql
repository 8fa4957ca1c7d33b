WITH calendar AS (
    SELECT
        month, lower(monthname(make_date(2000, month, 1))) AS month_name,
        coalesce(sum(day(last_day(make_date(year, month, 1)))), 0)::BIGINT AS days
    FROM months LEFT JOIN data_years ON true
    GROUP BY month
),
counts AS (
    SELECT state_code, month, c.month_name, count(line_id) AS deaths, days
    FROM (SELECT * FROM state_codes, calendar) c LEFT JOIN opioid_deaths USING (state_code, month)
    GROUP BY ALL
)
SELECT
    *,
    deaths / days / (nullif(sum(deaths) OVER state, 0) / sum(days) OVER state) AS seasonal_index
FROM counts
WINDOW state AS (PARTITION BY state_code)
