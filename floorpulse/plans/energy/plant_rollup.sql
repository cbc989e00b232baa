-- uses: report_usage
SELECT day, ['total', 'base', 'plant', 'shop', 'line'][depth + 1] AS level,
       if(depth >= 1, coalesce(base_code, ''), '') AS base_code,
       if(depth >= 2, coalesce(plant_code, ''), '') AS plant_code,
       if(depth >= 3, coalesce(shop_code, ''), '') AS shop_code,
       if(depth >= 4, coalesce(proline_code, ''), '') AS proline_code,
       count(DISTINCT device_eam_code) AS devices, sum(made)::BIGINT AS units, sum(energy) AS energy_kwh
FROM (SELECT *, unnest(range(5)) AS depth FROM report_usage)
GROUP BY 1, 2, 3, 4, 5, 6
