WITH events AS (
    SELECT
        *,
        lag(died_at) OVER (PARTITION BY fips ORDER BY died_at) AS previous_at,
        died_at > previous_at + INTERVAL 72 HOURS AS starts
    FROM (SELECT DISTINCT certificate_id, fips, died_at FROM notices WHERE reports AND is_overdose)
)
SELECT
    fips, min(died_at)::DATE AS first_day, max(died_at)::DATE AS last_day,
    (epoch_us(max(died_at)) - epoch_us(min(died_at))) // 1000000 AS span_seconds,
    count(*) AS events
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY fips ORDER BY died_at) AS burst
    FROM events
)
GROUP BY fips, burst
HAVING count(*) >= 2
