WITH measured AS (
    SELECT *, if(replace(line, ' ', '') <> '', length(line)::INT, NULL) AS size FROM death_lines
)
SELECT
    file_name, year IS NOT NULL AS is_record_file, year,
    count(*) AS lines,
    count(*) - count(size) AS blank_lines,
    count(*) FILTER (size < 488) AS short_lines,
    count(*) FILTER (size > 490) AS long_lines,
    count(*) FILTER (regexp_matches(line, '[^\x00-\x7F]')) AS non_ascii_lines,
    min(size) AS min_length, max(size) AS max_length
FROM measured LEFT JOIN (SELECT DISTINCT file_name, year FROM record_file_lines) USING (file_name)
GROUP BY ALL
