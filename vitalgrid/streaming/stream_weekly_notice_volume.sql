SELECT
    if(state_code IS NULL, 'unknown', state_abbr) AS state_abbr,
    died_at::DATE - (isodow(died_at) - 1)::INT AS week_start,
    count(*) AS notices,
    count(*) FILTER (kind = 'report') AS reports,
    count(*) FILTER (kind = 'amend') AS amendments,
    count(*) FILTER (kind = 'void') AS voids,
    count(*) FILTER (received_at > died_at + INTERVAL 672 HOURS) AS late_notices
FROM notices
WHERE died_at IS NOT NULL
GROUP BY 1, 2
