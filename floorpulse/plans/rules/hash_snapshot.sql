SELECT hash_key, polled_at AT TIME ZONE 'UTC' AS polled_at,
       list(field_name ORDER BY field_name) AS field_names,
       list(field_value ORDER BY field_name) AS field_values,
       polls.polled_at = (SELECT max(polled_at) FROM hash_polls) AS in_last_poll
FROM hash_polls polls
GROUP BY hash_key, polls.polled_at
QUALIFY row_number() OVER (PARTITION BY hash_key ORDER BY polls.polled_at DESC) = 1
