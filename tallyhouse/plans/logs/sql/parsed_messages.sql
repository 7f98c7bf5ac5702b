-- One row per host and XML text, with what can be read from it.
SELECT host, first_received_at, messages,
       CASE WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{6}Z'
                 AND time_text NOT LIKE '0000%'
            THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%fZ') END AS event_time,
       regexp_extract_all(event_xml, '(?s)<EventID(?:\s(?:[^>]*[^>/])?)?>(.*?)</EventID>', 1)[1]
           AS opened_code,
       if(regexp_extract(event_xml, '<EventID(?:\s[^>]*|/)?>') LIKE '%/>', NULL, opened_code)
           AS code,
       regexp_extract_all(event_xml, '(?s)<Channel(?:\s(?:[^>]*[^>/])?)?>(.*?)</Channel>', 1)[1]
           AS channel,
       if(regexp_full_match(number_text, '\d{1,18}'), number_text, NULL)::BIGINT AS record_no,
       map_from_entries([
           (name, nullif(nullif(texts[list_position(names, name)], ''), '-'))
           FOR name IN list_distinct(names)
       ]) AS fields
FROM (
    SELECT host, event_xml, min(received_at) AS first_received_at,
           count(DISTINCT message_id) AS messages,
           regexp_extract(event_xml, '\bSystemTime=("[^"]*"|''[^'']*'')', 1)[2:-2] AS time_text,
           regexp_extract_all(
               event_xml, '(?s)<EventRecordID(?:\s(?:[^>]*[^>/])?)?>(.*?)</EventRecordID>', 1
           )[1] AS number_text,
           regexp_extract_all(event_xml, '(?s)<Data\s+Name=["''](\w+)["'']\s*>(.*?)</Data>', 1)
               AS names,
           regexp_extract_all(event_xml, '(?s)<Data\s+Name=["''](\w+)["'']\s*>(.*?)</Data>', 2)
               AS texts
    FROM forwarded_events
    GROUP BY host, event_xml
)
