SELECT
    year,
    count(*) FILTER (is_overdose) AS n_underlying,
    count(*) FILTER (list_contains(lists, 'opioid')) AS n_contributing
FROM records
GROUP BY year
