SELECT
    year, coalesce(array_to_string(classes, '+'), '') AS combination, count(*) AS deaths,
    count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM overdoses
GROUP BY year, combination
