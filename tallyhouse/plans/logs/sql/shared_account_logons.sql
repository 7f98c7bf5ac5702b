-- with: host_events, distinct_logons
WITH remote AS (
    SELECT DISTINCT host, logon_id, event_time AS started_at, account,
           fields['IpAddress'] AS address
    FROM host_events
    WHERE code = '4624' AND account IS NOT NULL AND address IS NOT NULL
), logons AS (
    SELECT remote.*, least(next_logoff, started_at + INTERVAL 24 HOUR) AS closed_at
    FROM remote JOIN distinct_logons USING (host, logon_id, started_at)
)
SELECT own.* EXCLUDE (closed_at), count(DISTINCT other.address) AS other_addresses
FROM logons AS own
LEFT JOIN logons AS other
    ON other.account = own.account AND other.address <> own.address
    AND other.started_at <= own.started_at AND own.started_at < other.closed_at
GROUP BY ALL
