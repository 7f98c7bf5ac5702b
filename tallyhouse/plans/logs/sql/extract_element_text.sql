-- with: log_records
SELECT file_id, code AS value FROM log_records
