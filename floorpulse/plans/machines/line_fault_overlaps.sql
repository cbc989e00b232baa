-- uses: held_states
WITH faults AS (
  SELECT coalesce(plant_code, '') AS plant_code, coalesce(proline_code, '') AS proline_code, ts_ms, until_ms
  FROM held_states WHERE machinestatus = 3),
counted AS (
  SELECT plant_code, proline_code, instant, count(*) FILTER (ts_ms <= instant AND instant < until_ms) AS devices
  FROM (SELECT DISTINCT plant_code, proline_code, unnest([ts_ms, until_ms]) AS instant FROM faults)
  JOIN faults USING (plant_code, proline_code)
  GROUP BY ALL)
SELECT plant_code, proline_code, epoch_ms(min(instant)) AS start_time, epoch_ms(max(next_instant)) AS end_time,
       max(devices)::INT AS peak_devices
FROM (SELECT *, lead(instant) OVER line AS next_instant, count_if(devices < 2) OVER line AS calm_so_far
      FROM counted WINDOW line AS (PARTITION BY plant_code, proline_code ORDER BY instant))
WHERE devices >= 2
GROUP BY plant_code, proline_code, calm_so_far
