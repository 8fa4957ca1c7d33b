WITH feed AS (SELECT max(received_at) AS latest FROM death_notices HAVING count(*) > 0),
aged AS (
    SELECT
        state_code,
        datediff('month', died_at, latest) AS ago,
        greatest(0, datediff('month', died_at, received_at)) AS lag
    FROM provisional_deaths, feed
    WHERE is_opioid
),
figures AS (
    SELECT
        state_code,
        strftime(latest - to_months(n::INT), '%Y%m')::INT AS yearmonth,
        n::INT AS months_ago,
        (SELECT count(*) FROM aged WHERE aged.state_code = s.state_code AND ago = n) AS reported,
        (SELECT avg((lag <= n)::INT) FROM aged WHERE ago >= 12) AS completeness
    FROM state_codes s, feed, range(12) recent(n)
)
SELECT *, reported / nullif(completeness, 0) AS estimate FROM figures
