-- with: host_events
SELECT account, count(*) AS logons, count(*) FILTER (is_privileged) AS privileged,
       count(DISTINCT host) FILTER (is_privileged) AS hosts
FROM (
    SELECT host, account,
           EXISTS (
               SELECT 1 FROM host_events AS given
               WHERE given.code = '4672' AND given.host = logon.host
                 AND given.fields['SubjectLogonId'] = logon.logon_id
                 AND abs(epoch_us(given.event_time) - epoch_us(logon.event_time)) <= 5000000
           ) AS is_privileged
    FROM host_events AS logon
    WHERE code = '4624' AND account IS NOT NULL
)
GROUP BY account
HAVING privileged > 0
