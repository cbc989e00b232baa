-- uses: elements, timely_readings
WITH faults AS (
  SELECT device_eam_code, ts_ms // 300000 AS slot, count(*) AS fault_reports FROM elements
  WHERE machinestatus = 3 AND device_eam_code <> ''
    AND abs(ts_ms::HUGEINT * 1000 - epoch_us(arrived_at)) <= 3600000000
  GROUP BY ALL)
SELECT device_eam_code, epoch_ms(slot * 300000) AS window_start, collection_point_code, fault_reports,
       count(*) AS readings, avg(point_value) AS mean_value, max(point_value) AS max_value
FROM (SELECT *, ts_ms // 300000 AS slot FROM timely_readings) JOIN faults USING (device_eam_code, slot)
WHERE collection_point_code <> '' AND isfinite(point_value)
GROUP BY ALL
