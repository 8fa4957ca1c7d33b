WITH counts AS (
    SELECT year, age_label, if(is_overdose, 'overdose', underlying[1:3]) AS cause, count(*) AS n
    FROM deaths
    WHERE age BETWEEN 1 AND 11
    GROUP BY ALL
)
SELECT
    year, age_label AS age,
    (row_number() OVER (PARTITION BY year, age_label ORDER BY n DESC, cause))::INT AS position,
    cause, n AS deaths, n / sum(n) OVER (PARTITION BY year, age_label) AS share
FROM counts
QUALIFY position <= 10
