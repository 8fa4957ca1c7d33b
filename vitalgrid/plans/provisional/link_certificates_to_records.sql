WITH by_line AS (
    SELECT certificate_id, line_id, 'same_line' AS method
    FROM (
        SELECT *, row_number() OVER (PARTITION BY year, line ORDER BY certificate_id) AS k
        FROM provisional_deaths
    )
    JOIN (SELECT *, row_number() OVER (PARTITION BY year, line ORDER BY line_id) AS k FROM deaths)
        USING (year, line, k)
),
by_fields AS (
    SELECT certificate_id, line_id, 'same_fields' AS method
    FROM (
        SELECT
            certificate_id,
            (year, fips, month_text, sex, age_text, race_text, hispanic_text, underlying) AS fields,
            row_number() OVER (PARTITION BY fields ORDER BY certificate_id) AS k
        FROM provisional_deaths ANTI JOIN by_line USING (certificate_id)
    )
    JOIN (
        SELECT
            line_id,
            (year, fips, month_text, sex, age_text, race_text, hispanic_text, underlying) AS fields,
            row_number() OVER (PARTITION BY fields ORDER BY line_id) AS k
        FROM deaths ANTI JOIN by_line USING (line_id)
    ) USING (fields, k)
)
SELECT certificate_id, year, fips, line_id, coalesce(method, 'none') AS link
FROM provisional_deaths LEFT JOIN (FROM by_line UNION ALL FROM by_fields) USING (certificate_id)
