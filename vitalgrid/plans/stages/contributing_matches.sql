SELECT
    line_id,
    count(*) FILTER (list_name = 'opioid') > 0 AS opioid,
    count(*) FILTER (list_name = 'benzo') > 0 AS benzo
FROM records LEFT JOIN codes ON cause_field = 'contributing' AND contains(contributing, icdcode)
GROUP BY line_id
