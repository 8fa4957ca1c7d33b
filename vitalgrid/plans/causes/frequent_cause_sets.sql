WITH RECURSIVE mentioned AS MATERIALIZED (
    SELECT line_id, unnest(mentions) AS code, (SELECT count(*) FROM overdoses) AS total
    FROM overdoses
),
supported AS (
    SELECT line_id, []::VARCHAR[] AS items, '' AS last_code FROM overdoses
    UNION ALL
    SELECT line_id, list_append(items, code), code
    FROM supported JOIN mentioned USING (line_id)
    WHERE code > last_code
    QUALIFY count(*) OVER (PARTITION BY items, code) >= greatest(10, total / 100)
)
SELECT
    array_to_string(items, ' ') AS codes, len(items)::INT AS size, count(*) AS deaths,
    count(*) / (SELECT count(*) FROM overdoses) AS support
FROM supported
WHERE len(items) > 0
GROUP BY items
