-- with: log_records
SELECT file_id, coalesce(records, 0) AS records, coalesce(without_id, 0) AS without_id,
       len(string_split(file_text, '<Event>')) - 1 AS start_tags,
       len(string_split(file_text, '</Event>')) - 1 AS end_tags,
       start_tags > 0 AND NOT contains(string_split(file_text, '<Event>')[-1], '</Event>')
           AS cut_off
FROM event_log_files
LEFT JOIN (
    SELECT file_id, count(*) AS records, count(*) - count(code) AS without_id
    FROM log_records
    GROUP BY file_id
) USING (file_id)
