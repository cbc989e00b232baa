-- uses: messages
SELECT msg_id, list(DISTINCT unique_id) AS listed
FROM messages JOIN whitelist_polls ON equipment = device_eam_code AND polled_at <= arrived_at
GROUP BY msg_id
