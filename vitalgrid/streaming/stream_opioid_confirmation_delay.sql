SELECT DISTINCT ON (certificate_id)
    certificate_id, notice_id, fips, first_at::DATE AS first_received_on,
    (epoch_us(received_at) - epoch_us(first_at)) // 1000000 AS wait_seconds
FROM (SELECT *, min(received_at) OVER (PARTITION BY certificate_id) AS first_at FROM notices)
WHERE reports AND is_opioid
ORDER BY received_at, notice_id
