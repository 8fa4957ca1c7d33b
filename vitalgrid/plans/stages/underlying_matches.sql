SELECT
    underlying,
    count(*) AS records,
    EXISTS (
        FROM codes
        WHERE list_name = 'overdose'
            AND cause_field = 'underlying'
            AND contains(underlying, icdcode)
    ) AS is_overdose
FROM records
GROUP BY underlying
