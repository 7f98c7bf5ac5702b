-- Every record of the log files, with the texts of the elements that the queries use.
SELECT *,
       regexp_extract_all(record, '(?s)<EventID(?:\s(?:[^>]*[^>/])?)?>(.*?)</EventID>', 1)[1]
           AS code,
       regexp_extract_all(record, '(?s)<Channel(?:\s(?:[^>]*[^>/])?)?>(.*?)</Channel>', 1)[1]
           AS channel,
       regexp_extract_all(
           record, '(?s)<EventRecordID(?:\s(?:[^>]*[^>/])?)?>(.*?)</EventRecordID>', 1
       )[1] AS number_text,
       if(regexp_full_match(number_text, '\d{1,18}'), number_text, NULL)::BIGINT AS record_no
FROM (
    SELECT file_id, host, collected_at,
           unnest(regexp_extract_all(file_text, '(?s)<Event>.*?</Event>')) AS record
    FROM event_log_files
)
