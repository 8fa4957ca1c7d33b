WITH cut_offs AS (
    SELECT DISTINCT
        year, month, lag_months::INT AS lag_months,
        date_trunc('month', died_at) + to_months(lag_months::INT) AS cut_off
    FROM notices, range(13) lags(lag_months)
    WHERE cut_off <= (SELECT max(received_at) FROM death_notices)
),
known AS (
    SELECT DISTINCT ON (cut_off, certificate_id) cut_off, year, month, reports, is_opioid
    FROM (SELECT DISTINCT cut_off FROM cut_offs)
    JOIN notices ON date_trunc('month', received_at) <= cut_off
    ORDER BY revision DESC, notice_id DESC
)
SELECT
    year * 100 + month AS yearmonth, lag_months,
    count(*) FILTER (reports) AS all_deaths,
    count(*) FILTER (reports AND is_opioid) AS opioid_deaths
FROM cut_offs LEFT JOIN known USING (cut_off, year, month)
GROUP BY ALL
