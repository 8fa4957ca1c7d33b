PIVOT opioid_deaths
ON month_name IN (
    'january', 'february', 'march', 'april', 'may', 'june',
    'july', 'august', 'september', 'october', 'november', 'december'
)
USING count(*)
GROUP BY fips, year
