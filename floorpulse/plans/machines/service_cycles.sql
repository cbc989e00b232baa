-- uses: held_states
WITH renewals AS (
  SELECT device_eam_code, epoch_us(started_at) // 1000 AS start_ms, min(kind) AS began_with
  FROM maintenance_events
  WHERE device_eam_code <> '' AND started_at IS NOT NULL AND kind IN ('repair', 'service')
  GROUP BY ALL),
cycles AS (
  SELECT *, lead(start_ms) OVER device AS end_ms, lead(began_with) OVER device AS ended_with
  FROM renewals WINDOW device AS (PARTITION BY device_eam_code ORDER BY start_ms)
  QUALIFY end_ms IS NOT NULL)
SELECT c.device_eam_code, epoch_ms(start_ms) AS start_time, epoch_ms(end_ms) AS end_time, began_with, ended_with,
       coalesce(sum(least(until_ms, end_ms) - greatest(ts_ms, start_ms)) FILTER (ts_ms IS NOT NULL), 0) / 3600000
         AS running_hours
FROM cycles c LEFT JOIN held_states h
  ON c.device_eam_code = h.device_eam_code AND machinestatus = 1 AND ts_ms < end_ms AND until_ms > start_ms
GROUP BY ALL
