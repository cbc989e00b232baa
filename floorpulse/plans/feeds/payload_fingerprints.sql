SELECT upper(md5(body)) AS fingerprint, count(*) AS deliveries, min(msg_id) AS first_msg_id,
       min(arrived_at) AT TIME ZONE 'UTC' AS first_arrived_at,
       max(arrived_at) AT TIME ZONE 'UTC' AS last_arrived_at
FROM json_messages
WHERE body IS NOT NULL
GROUP BY ALL
