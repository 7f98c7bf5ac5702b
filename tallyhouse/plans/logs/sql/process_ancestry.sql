-- with: host_events
WITH RECURSIVE processes AS (
    SELECT host, event_time AS started_at, fields['NewProcessId'] AS process_id,
           min(fields['ProcessId']) AS parent_id
    FROM host_events
    WHERE code = '4688' AND process_id IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT child.*, parent.started_at AS parent_started_at
    FROM processes AS child
    ASOF LEFT JOIN processes AS parent
        ON parent.host = child.host AND parent.process_id = child.parent_id
        AND parent.started_at < child.started_at
), traced AS (
    SELECT host, started_at, process_id, process_id AS root_process_id,
           started_at AS root_started_at, 0 AS depth
    FROM linked
    WHERE parent_started_at IS NULL
    UNION ALL
    SELECT child.host, child.started_at, child.process_id, root_process_id, root_started_at,
           depth + 1
    FROM traced
    JOIN linked AS child
        ON child.host = traced.host AND child.parent_id = traced.process_id
        AND child.parent_started_at = traced.started_at
)
SELECT * FROM traced
