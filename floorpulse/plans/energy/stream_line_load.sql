-- uses: elements
SELECT coalesce(plant_code, '') AS plant_code, coalesce(proline_code, '') AS proline_code,
       epoch_ms((ts_ms // 900000 - back) * 900000) AS window_start, count(*) AS reports,
       avg(kw) AS mean_kw, max(kw) AS max_kw, count(*) FILTER (machinestatus = 1) / count(*) AS running_share
FROM (SELECT *, unnest(range(4)) AS back FROM elements
      WHERE abs(ts_ms::HUGEINT * 1000 - epoch_us(arrived_at)) <= 3600000000 AND kw IS NOT NULL)
GROUP BY 1, 2, 3
