SELECT
    drug_class, fips, year, month, count(line_id) AS deaths, poptot,
    count(line_id) / nullif(poptot, 0) AS death_rate
FROM (SELECT * FROM grid, drug_classes)
LEFT JOIN (SELECT *, unnest(classes) AS drug_class FROM overdoses)
    USING (drug_class, fips, year, month)
GROUP BY drug_class, fips, year, month, poptot
