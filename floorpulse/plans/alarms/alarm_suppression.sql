-- uses: matched_readings
WITH RECURSIVE breaches AS (
  SELECT point_id, ts_ms, msg_id, point_value FROM matched_readings
  WHERE ts_ms BETWEEN 1000000000000 AND 9999999999999 AND isfinite(point_value) AND point_value > upper_limit),
periods AS (
  SELECT point_id, min(ts_ms) AS start_ms FROM breaches GROUP BY point_id
  UNION ALL
  SELECT point_id, min(ts_ms) FROM periods JOIN breaches USING (point_id)
  WHERE ts_ms >= start_ms + 36000000 GROUP BY point_id)
SELECT point_id, epoch_ms(start_ms) AS start_time, epoch_ms(start_ms + 36000000) AS end_time,
       first(msg_id ORDER BY ts_ms, msg_id) AS msg_id, count(*) - 1 AS suppressed,
       max(point_value) AS peak_value
FROM periods JOIN breaches USING (point_id)
WHERE ts_ms >= start_ms AND ts_ms < start_ms + 36000000
GROUP BY point_id, start_ms
