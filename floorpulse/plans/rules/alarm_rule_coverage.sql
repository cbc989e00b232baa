WITH seen AS (
  SELECT device_eam_code || '|' || collection_point_code AS point_id, count(*) AS n,
         count(*) FILTER (length(collection_point_set) < 2) AS watched
  FROM point_readings GROUP BY ALL),
ruled AS (
  SELECT DISTINCT point_id, true AS has_rule FROM alarm_rule_polls
  WHERE polled_at = (SELECT max(polled_at) FROM alarm_rule_polls))
SELECT point_id, coalesce(n, 0) AS readings, coalesce(watched, 0) AS eligible,
       CASE WHEN has_rule IS NULL THEN 'no_rule' WHEN readings = 0 THEN 'no_readings'
            WHEN eligible = 0 THEN 'filtered_out' ELSE 'covered' END AS status
FROM seen FULL JOIN ruled USING (point_id)
WHERE point_id IS NOT NULL
