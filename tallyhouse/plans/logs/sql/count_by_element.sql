-- with: log_records
SELECT code AS value, count(*) AS n FROM log_records GROUP BY code
