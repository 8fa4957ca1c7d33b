SELECT
    file_name, drug_class, year,
    count(line_id) AS records,
    count(*) FILTER (is_overdose) AS n_underlying,
    count(*) FILTER (list_contains(lists, drug_class)) AS n_contributing,
    count(*) FILTER (is_overdose AND list_contains(lists, drug_class)) AS n_both
FROM (SELECT DISTINCT file_name, year FROM record_file_lines)
LEFT JOIN records USING (file_name, year)
CROSS JOIN drug_classes
GROUP BY ALL
