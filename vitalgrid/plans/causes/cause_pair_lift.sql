WITH mentioned AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS n
    FROM (SELECT line_id, unnest(mentions) AS code FROM overdoses)
)
SELECT
    a.code AS code_a, b.code AS code_b, count(*) AS deaths, a.n AS deaths_a, b.n AS deaths_b,
    count(*) * (SELECT count(*) FROM overdoses) / (a.n * b.n) AS lift
FROM mentioned a JOIN mentioned b USING (line_id)
WHERE a.code < b.code
GROUP BY a.code, b.code, a.n, b.n
HAVING count(*) >= 5
