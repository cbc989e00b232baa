WITH timed AS (
  SELECT device_eam_code, ts_ms, epoch_us(arrived_at) // 1000 - ts_ms AS delay,
         max(ts_ms) OVER (PARTITION BY device_eam_code ORDER BY epoch_us(arrived_at)
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ms
  FROM point_readings WHERE device_eam_code <> '' AND ts_ms BETWEEN 1000000000000 AND 9999999999999)
SELECT device_eam_code, count(*) AS readings, min(delay) AS min_delay_ms,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_ms,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_ms,
       max(delay) AS max_delay_ms, count(*) FILTER (ts_ms < newest_ms) AS out_of_order
FROM timed
GROUP BY device_eam_code
