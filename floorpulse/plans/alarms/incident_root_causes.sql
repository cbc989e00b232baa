-- uses: alarms, reports, held_states, outliers
WITH signs AS (
  SELECT device_eam_code AS device, ts_ms AS at_ms, 1 AS stage, collection_point_code AS detail FROM outliers
  UNION ALL SELECT keycode, alarm_ms, 2, alarm_id FROM alarms
  UNION ALL SELECT device_eam_code, ts_ms, 3, NULL FROM held_states
            WHERE machinestatus = 3 AND previous_status IS DISTINCT FROM 3),
located AS (
  SELECT signs.*, plant, line, if(plant IS NULL, device, NULL) AS lone,
         at_ms - lag(at_ms) OVER (PARTITION BY plant, line, lone ORDER BY at_ms) AS gap
  FROM signs
  ASOF LEFT JOIN (
    SELECT device_eam_code, coalesce(plant_code, '') AS plant, coalesce(proline_code, '') AS line,
           if(ts_ms = min(ts_ms) OVER (PARTITION BY device_eam_code), -62135596800000, ts_ms) AS since_ms
    FROM reports) ON device = device_eam_code AND at_ms >= since_ms)
SELECT plant AS plant_code, line AS proline_code, epoch_ms(min(at_ms)) AS start_time,
       epoch_ms(max(at_ms)) AS end_time, count(*) FILTER (stage = 1) AS excursions,
       count(*) FILTER (stage = 2) AS alarms, count(*) FILTER (stage = 3) AS faults,
       count(DISTINCT device) > 1 AS spread, first(device ORDER BY at_ms, stage, device) AS origin_device,
       ['excursion', 'alarm', 'fault'][first(stage ORDER BY at_ms, stage)] AS origin_kind,
       first(detail ORDER BY at_ms, stage, device, detail) AS origin_detail
FROM (SELECT *, count(*) FILTER (gap > 300000) OVER (PARTITION BY plant, line, lone ORDER BY at_ms) AS incident
      FROM located)
GROUP BY plant, line, lone, incident
HAVING max(stage) > 1
