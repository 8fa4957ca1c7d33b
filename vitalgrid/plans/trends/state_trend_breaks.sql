WITH series AS (
    SELECT state_code, t, yearmonth, sum(deaths)::BIGINT AS y FROM monthly GROUP BY ALL
),
points AS (
    SELECT
        state_code, joint.yearmonth AS b, p.t - joint.t AS t, greatest(0, p.t - joint.t) AS h, p.y
    FROM series joint JOIN series p USING (state_code)
),
fits AS (
    SELECT
        state_code, b, sum(y)::BIGINT AS total,
        var_pop(t) * var_pop(h) - covar_pop(t, h) ** 2 AS determinant,
        (covar_pop(t, y) * var_pop(h) - covar_pop(h, y) * covar_pop(t, h)) / determinant AS s,
        (covar_pop(h, y) * var_pop(t) - covar_pop(t, y) * covar_pop(t, h)) / determinant AS u,
        avg(y) - s * avg(t) - u * avg(h) AS c
    FROM points
    GROUP BY state_code, b
    HAVING sum(y) >= 20 AND count(*) FILTER (t < 0) >= 12 AND count(*) FILTER (t > 0) >= 12
),
errors AS (
    SELECT
        state_code, total AS deaths, b AS break_yearmonth, s AS slope_before, s + u AS slope_after,
        sum((y - c - s * t - u * h) ** 2) AS squared_error
    FROM fits JOIN points USING (state_code, b)
    GROUP BY ALL
)
SELECT DISTINCT ON (state_code) *
FROM errors
WINDOW state AS (PARTITION BY state_code)
QUALIFY squared_error <= greatest(1e-9, (1 + 1e-9) * min(squared_error) OVER state)
ORDER BY break_yearmonth
