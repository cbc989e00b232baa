SELECT coalesce(point_id, '') AS point_id, polled_at AT TIME ZONE 'UTC' AS polled_at, upper_limit,
       coalesce(alarm_system, '') AS alarm_system, coalesce(alarm_id, '') AS alarm_id,
       coalesce(alarm_id_name, '') AS alarm_id_name, coalesce(alarm_level, '') AS alarm_level,
       polled_at = max(polled_at) OVER () AS in_last_poll
FROM alarm_rule_polls
QUALIFY row_number() OVER (PARTITION BY coalesce(point_id, '') ORDER BY polled_at DESC, row_id DESC) = 1
