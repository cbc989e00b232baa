SELECT coalesce(equipment, '') AS equipment, coalesce(unique_id, '') AS unique_id,
       concat('whiteList:', equipment, ':', unique_id) AS whitelist_key,
       min(polled_at) AT TIME ZONE 'UTC' AS first_polled_at,
       max(polled_at) AT TIME ZONE 'UTC' AS last_polled_at, count(DISTINCT polled_at) AS polls,
       max(polled_at) = (SELECT max(polled_at) FROM whitelist_polls) AS in_last_poll
FROM whitelist_polls
GROUP BY 1, 2, 3
