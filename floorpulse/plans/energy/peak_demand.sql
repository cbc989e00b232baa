-- uses: reports
WITH demand AS (
  SELECT plant_code, day, slot_ms, sum(kw) AS kw, max(sum(kw)) OVER (PARTITION BY plant_code, day) AS peak
  FROM (SELECT coalesce(plant_code, '') AS plant_code, day, ts_ms // 900000 * 900000 AS slot_ms,
               device_eam_code, avg(kw) AS kw
        FROM reports WHERE kw IS NOT NULL GROUP BY 1, 2, 3, 4)
  GROUP BY plant_code, day, slot_ms)
SELECT plant_code, day, epoch_ms(min(slot_ms) FILTER (peak - kw <= 0.000001)) AS peak_start,
       max(kw) AS peak_kw, avg(kw) AS mean_kw, avg(kw) / nullif(max(kw), 0) AS load_factor
FROM demand
GROUP BY plant_code, day
