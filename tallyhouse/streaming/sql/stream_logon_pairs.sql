-- with: host_events
SELECT DISTINCT host, logon_id, logon.event_time AS started_at, logoff.event_time AS ended_at
FROM host_events AS logon JOIN host_events AS logoff USING (host, logon_id)
WHERE logon.code = '4624' AND logoff.code = '4634'
  AND ended_at BETWEEN started_at AND started_at + INTERVAL 24 HOURS
