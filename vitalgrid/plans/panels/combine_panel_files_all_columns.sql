SELECT
    file_name, line_no, fips, year, month, column_names,
    [cells[list_position(header, name)] FOR name IN column_names] AS cells
FROM (
    SELECT
        *,
        list_sort([
            name FOR name IN list_distinct(header)
            IF name NOT IN ('', 'fips', 'year', 'month')
                AND cells[list_position(header, name)] <> ''
        ]) AS column_names
    FROM archive_rows
)
