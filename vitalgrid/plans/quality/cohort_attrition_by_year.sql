WITH staged AS (
    SELECT
        year, drug_class, line_id, is_overdose,
        CASE WHEN is_overdose AND list_contains(lists, drug_class) THEN
            coalesce(list_position(
                ['bad_code', 'unknown_state', 'bad_county', 'unknown_county', 'bad_month'], reason
            ), 6) - 1
        END AS screens_passed
    FROM data_years LEFT JOIN records USING (year) CROSS JOIN drug_classes
)
SELECT
    year, drug_class,
    count(line_id) AS records,
    count(*) FILTER (is_overdose) AS overdose,
    count(screens_passed) AS cohort,
    count(*) FILTER (screens_passed >= 1) AS numeric_codes,
    count(*) FILTER (screens_passed >= 2) AS known_state,
    count(*) FILTER (screens_passed >= 3) AS numeric_county,
    count(*) FILTER (screens_passed >= 4) AS known_county,
    count(*) FILTER (screens_passed >= 5) AS counted,
    (cohort - counted) / nullif(cohort, 0) AS lost_share
FROM staged
GROUP BY year, drug_class
