SELECT element,
       regexp_extract_all(
           header, '(?s)<' || element || '(?:\s(?:[^>]*[^>/])?)?>(.*?)</' || element || '>', 1
       )[1] AS value,
       count(*) AS n
FROM (
    SELECT header, unnest(['EventID', 'Level', 'Channel', 'Computer']) AS element
    FROM (
        SELECT unnest(regexp_extract_all(file_text, '(?s)<System>.*?</System>')) AS header
        FROM event_log_files
    )
)
GROUP BY ALL
