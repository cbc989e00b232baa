-- uses: matched_readings
WITH newest AS (
  SELECT point_id, last(upper_limit ORDER BY row_id) AS new_limit FROM alarm_rule_polls
  WHERE polled_at = (SELECT max(polled_at) FROM alarm_rule_polls) GROUP BY point_id)
SELECT point_id, count(*) FILTER (was) AS old_alarms, count(*) FILTER (would) AS new_alarms,
       count(*) FILTER (would AND NOT was) AS gained, count(*) FILTER (was AND NOT would) AS lost
FROM (SELECT point_id, coalesce(point_value > upper_limit, false) AS was,
             coalesce(point_value > new_limit, false) AS would
      FROM matched_readings LEFT JOIN newest USING (point_id) WHERE isfinite(point_value))
GROUP BY point_id
HAVING old_alarms + new_alarms > 0
