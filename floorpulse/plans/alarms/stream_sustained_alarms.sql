-- uses: matched_readings
SELECT msg_id, point_id, arrived_at AT TIME ZONE 'UTC' AS arrived_at, point_value,
       first(msg_id) OVER streak AS first_msg_id
FROM (SELECT *, count_if(point_value <= upper_limit)
                OVER (PARTITION BY point_id ORDER BY arrived_at, msg_id) AS calm_so_far
      FROM matched_readings WHERE isfinite(point_value) AND upper_limit IS NOT NULL)
WHERE point_value > upper_limit
WINDOW streak AS (PARTITION BY point_id, calm_so_far ORDER BY arrived_at, msg_id)
QUALIFY row_number() OVER streak = 3
