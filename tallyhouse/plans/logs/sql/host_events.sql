-- with: parsed_messages
SELECT *, date_trunc('hour', event_time) AS hour_start,
       lower(fields['TargetUserName']) AS account, fields['TargetLogonId'] AS logon_id
FROM parsed_messages
WHERE event_time IS NOT NULL
