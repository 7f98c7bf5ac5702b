-- with: host_events
SELECT host, event_time, opened_code AS code, channel, record_no, first_received_at, messages
FROM host_events
