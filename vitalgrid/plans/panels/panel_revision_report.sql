WITH edits AS (
    SELECT list_name, cause_field, icdcode, arg_max(action, change_id) AS action
    FROM cause_list_changes
    WHERE action IN ('add', 'remove')
        AND icdcode <> '' AND cause_field IN ('underlying', 'contributing')
    GROUP BY ALL
),
versions AS (
    SELECT *, false AS is_amended FROM codes
    UNION ALL
    SELECT *, true FROM codes ANTI JOIN edits USING (list_name, cause_field, icdcode)
    UNION ALL
    SELECT list_name, cause_field, icdcode, true FROM edits WHERE action = 'add'
),
hits AS (
    SELECT DISTINCT line_id, is_amended, list_name
    FROM deaths
    JOIN versions ON contains(if(cause_field = 'underlying', underlying, contributing), icdcode)
),
memberships AS (
    SELECT
        line_id, list_name AS drug_class,
        bool_or(NOT is_amended) AS in_old, bool_or(is_amended) AS in_new
    FROM hits
    SEMI JOIN (FROM hits WHERE list_name = 'overdose') USING (line_id, is_amended)
    SEMI JOIN (FROM versions WHERE cause_field = 'contributing') USING (list_name, is_amended)
    GROUP BY ALL
)
SELECT
    drug_class, fips, year, month,
    count(*) FILTER (in_old AND loaded_at = first_at) AS published_deaths,
    count(*) FILTER (in_old AND loaded_at > first_at) AS late_deaths,
    count(*) FILTER (in_new AND NOT in_old) AS gained_deaths,
    count(*) FILTER (in_old AND NOT in_new) AS lost_deaths,
    count(*) FILTER (in_new) AS revised_deaths
FROM memberships
JOIN deaths USING (line_id)
JOIN (SELECT year, min(loaded_at) AS first_at FROM record_file_lines GROUP BY year) USING (year)
GROUP BY ALL
HAVING late_deaths + gained_deaths + lost_deaths > 0
