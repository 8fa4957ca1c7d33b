SELECT
    sex, age, education, count(*) AS records,
    CASE
        WHEN age IN (1, 2, 3) THEN 'child'
        WHEN sex = 'F' AND age IN (4, 5, 6) THEN 'woman_15_44'
        WHEN age IN (9, 10, 11) THEN 'senior'
        WHEN education IN ('edu_8th', 'edu_high') THEN 'no_college'
    END AS label
FROM well_coded
GROUP BY ALL
