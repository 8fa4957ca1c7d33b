SELECT
    file_name, coalesce(reason, 'accepted') AS outcome, count(*) AS records,
    min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM records
GROUP BY ALL
