-- with: log_records
SELECT host, channel, record_no, count(*) OVER same_record AS copies, file_id, code
FROM log_records
WHERE channel IS NOT NULL AND record_no IS NOT NULL
WINDOW same_record AS (PARTITION BY host, channel, record_no)
QUALIFY row_number() OVER (
    same_record ORDER BY collected_at DESC, file_id DESC, code NULLS LAST
) = 1
