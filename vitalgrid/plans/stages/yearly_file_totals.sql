SELECT 'panel_year=' || year AS folder, year, count(*) AS cells, sum(deaths)::BIGINT AS opioid_death
FROM monthly
GROUP BY ALL
