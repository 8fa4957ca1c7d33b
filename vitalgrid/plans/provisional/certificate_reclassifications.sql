WITH said AS (
    SELECT
        *,
        CASE
            WHEN NOT reports THEN if(kind = 'void', 'void', 'unusable')
            WHEN is_overdose THEN if(is_opioid, 'opioid', 'other_overdose')
            WHEN underlying = '    ' OR list_contains(lists, 'pending') THEN 'pending'
            ELSE 'other_cause'
        END AS status
    FROM notices
)
SELECT
    a.status AS first_status, z.status AS current_status, count(*) AS certificates,
    count(*) FILTER (a.reports AND z.reports AND a.fips <> z.fips) AS moved
FROM (SELECT DISTINCT ON (certificate_id) * FROM said ORDER BY received_at, notice_id) a
JOIN (SELECT DISTINCT ON (certificate_id) * FROM said ORDER BY revision DESC, notice_id DESC) z
    USING (certificate_id)
GROUP BY ALL
