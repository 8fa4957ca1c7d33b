WITH added AS (
    SELECT
        *,
        list_sum([numbers[list_position(header, n)] FOR n IN ['asian', 'black', 'white']]) AS races,
        list_sum([numbers[list_position(header, n)] FOR n IN ['female', 'male', 'na']]) AS sexes,
        list_sum([
            numbers[list_position(header, name)]
            FOR name IN list_distinct(header) IF starts_with(name, 'age_')
        ]) AS ages
    FROM archive_rows
),
gaps AS (
    SELECT file_name, count(*) AS absent
    FROM (SELECT * FROM (SELECT DISTINCT file_name, year FROM archive_rows), counties, months)
    ANTI JOIN archive_rows USING (fips, year, month)
    GROUP BY ALL
)
SELECT
    file_name,
    count(fips) AS good_rows,
    count(*) FILTER (fips IS NULL AND line_no > 1 AND replace(line, ' ', '') <> '') AS bad_lines,
    count(fips) - count(DISTINCT (fips, year, month)) FILTER (fips IS NOT NULL) AS repeated_keys,
    coalesce(max(absent), 0) AS missing_cells,
    count(fips) - count(opioid_death) AS no_total,
    count(*) FILTER (races > opioid_death) AS race_excess,
    count(*) FILTER (ages > opioid_death) AS age_excess,
    count(*) FILTER (
        list_has_all(header, ['female', 'male', 'na']) AND coalesce(sexes, 0) <> opioid_death
    ) AS sex_mismatch
FROM archive_lines LEFT JOIN added USING (file_name, line_no) LEFT JOIN gaps USING (file_name)
GROUP BY file_name
