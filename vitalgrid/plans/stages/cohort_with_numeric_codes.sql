SELECT line_id, hispanic, race, month, age
FROM records
WHERE is_opioid AND reason IS DISTINCT FROM 'bad_code'
