-- Every logon with the time of the first logoff of its id at or after it.
-- with: host_events
SELECT logon.host, logon.logon_id, logon.event_time AS started_at, min(logon.account) AS account,
       min(logoff.event_time) AS next_logoff
FROM host_events AS logon
LEFT JOIN host_events AS logoff
    ON logoff.code = '4634' AND logoff.host = logon.host AND logoff.logon_id = logon.logon_id
    AND logoff.event_time >= logon.event_time
WHERE logon.code = '4624' AND logon.logon_id IS NOT NULL
GROUP BY logon.host, logon.logon_id, logon.event_time
