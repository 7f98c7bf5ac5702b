-- with: parsed_messages
SELECT host, channel, record_no + 1 AS first_missing,
       lead(record_no) OVER (PARTITION BY host, channel ORDER BY record_no) - 1 AS last_missing,
       last_missing - record_no AS missing
FROM parsed_messages
WHERE channel IS NOT NULL AND record_no IS NOT NULL
QUALIFY missing > 0
