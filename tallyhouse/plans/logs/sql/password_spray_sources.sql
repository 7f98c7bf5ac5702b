-- with: host_events
SELECT fields['IpAddress'] AS address, hour_start, count(DISTINCT account) AS accounts,
       count(DISTINCT host) AS hosts, count(*) AS failures
FROM host_events
WHERE code = '4625' AND address IS NOT NULL AND account IS NOT NULL
GROUP BY address, hour_start
HAVING accounts >= 10
