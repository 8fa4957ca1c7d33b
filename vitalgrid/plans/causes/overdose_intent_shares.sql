WITH by_class AS (
    SELECT *, count(*) OVER (PARTITION BY year, drug_class, sex_label) AS total
    FROM (SELECT line_id, year, sex_label, unnest(classes) AS drug_class FROM overdoses)
),
intents AS (
    FROM (SELECT line_id, unnest(lists) AS name FROM overdoses) WHERE starts_with(name, 'intent_')
)
SELECT
    year, drug_class, sex_label AS sex, coalesce(name, 'none') AS intent,
    count(*) AS deaths, count(*) / max(total) AS share
FROM by_class LEFT JOIN intents USING (line_id)
GROUP BY ALL
