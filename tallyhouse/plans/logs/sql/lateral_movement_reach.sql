-- with: host_events
WITH RECURSIVE reached AS (
    SELECT lower(host) AS node, event_time AS moment, true AS cleared
    FROM host_events
    WHERE code = '1102'
    UNION
    SELECT lower(host), event_time, false
    FROM reached
    JOIN host_events ON code = '4624' AND lower(fields['WorkstationName']) = node
        AND event_time >= moment
)
SELECT node AS host, min(moment) AS reached_at, bool_or(cleared) AS log_cleared
FROM reached
GROUP BY node
