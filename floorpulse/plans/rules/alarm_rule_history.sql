WITH polls AS (
  SELECT polled_at, lead(polled_at) OVER (ORDER BY polled_at) AS next_poll,
         row_number() OVER (ORDER BY polled_at) AS poll
  FROM (SELECT DISTINCT polled_at FROM alarm_rule_polls)),
versions AS (
  SELECT * FROM alarm_rule_polls JOIN polls USING (polled_at) WHERE point_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY point_id, polled_at ORDER BY row_id DESC) = 1),
periods AS (
  SELECT point_id, upper_limit, alarm_level, min(polled_at) AS since, last(next_poll ORDER BY poll) AS until
  FROM (SELECT *, poll - row_number() OVER (PARTITION BY point_id, upper_limit, alarm_level ORDER BY poll) AS run
        FROM versions)
  GROUP BY point_id, upper_limit, alarm_level, run)
SELECT p.point_id, since AT TIME ZONE 'UTC' AS valid_from, until AT TIME ZONE 'UTC' AS valid_to,
       p.upper_limit, p.alarm_level,
       CASE WHEN v.row_id IS NOT NULL THEN 'edited' WHEN until IS NOT NULL THEN 'deleted' END AS ended_by
FROM periods p LEFT JOIN versions v ON v.point_id = p.point_id AND v.polled_at = until
