-- uses: timely_readings
WITH spaced AS (
  SELECT device_eam_code, ts_ms, ts_ms - lag(ts_ms) OVER (PARTITION BY device_eam_code ORDER BY ts_ms) AS gap
  FROM timely_readings WHERE device_eam_code <> '')
SELECT device_eam_code, epoch_ms(min(ts_ms)) AS start_time, epoch_ms(max(ts_ms)) AS end_time, count(*) AS readings
FROM (SELECT *, count(*) FILTER (gap > 300000) OVER (PARTITION BY device_eam_code ORDER BY ts_ms) AS pauses
      FROM spaced)
GROUP BY device_eam_code, pauses
