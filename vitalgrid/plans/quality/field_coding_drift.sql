WITH raw AS (
    SELECT
        state_abbr, year, edu89, edu03, sex,
        age_text AS age, race_text AS race, hispanic_text AS hispanic
    FROM records
    WHERE state_code IS NOT NULL
),
shares AS (
    SELECT
        state_abbr, field, year, value,
        (sum(count(*)) OVER (PARTITION BY state_abbr, field, year))::BIGINT AS total,
        count(*) / sum(count(*)) OVER (PARTITION BY state_abbr, field, year) AS share
    FROM (UNPIVOT raw ON COLUMNS(* EXCLUDE (state_abbr, year)) INTO NAME field VALUE value)
    GROUP BY state_abbr, field, year, value
)
SELECT
    state_abbr, field, later.year, later.total AS records, earlier.total AS previous_records,
    1 - sum(if(later.value = earlier.value, least(later.share, earlier.share), 0)) AS distance
FROM shares later JOIN shares earlier USING (state_abbr, field)
WHERE earlier.year = later.year - 1
GROUP BY ALL
