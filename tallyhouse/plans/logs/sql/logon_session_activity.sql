-- with: host_events, distinct_logons
SELECT deed.host, deed.logon_id,
       CASE WHEN next_logoff IS NULL OR next_logoff >= event_time THEN logon.started_at END
           AS started_at,
       count(*) FILTER (code = '4688') AS processes,
       count(DISTINCT program) FILTER (code = '4688') AS programs,
       count(*) FILTER (code = '4673') AS privilege_uses
FROM (
    SELECT host, event_time, code, fields['SubjectLogonId'] AS logon_id,
           fields['NewProcessName'] AS program
    FROM host_events
    WHERE code IN ('4688', '4673') AND fields['SubjectLogonId'] IS NOT NULL
) AS deed
ASOF LEFT JOIN distinct_logons AS logon
    ON logon.host = deed.host AND logon.logon_id = deed.logon_id AND logon.started_at <= event_time
GROUP BY ALL
