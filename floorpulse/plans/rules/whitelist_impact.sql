-- uses: messages, listings
SELECT coalesce(device_eam_code, '') AS device_eam_code, point,
       count(*) FILTER (list_contains(listed, point)) AS kept,
       count(listed) - kept AS blanked, count(*) FILTER (listed IS NULL) AS dropped
FROM (SELECT *, upper(unnest(entries).key) AS point FROM messages LEFT JOIN listings USING (msg_id))
GROUP BY 1, 2
