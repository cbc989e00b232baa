-- uses: report_usage
SELECT plant_code, day,
       (row_number() OVER (PARTITION BY plant_code, day ORDER BY energy_kwh DESC, device_eam_code))::INT AS rank,
       device_eam_code, energy_kwh
FROM (SELECT coalesce(plant_code, '') AS plant_code, day, device_eam_code, round(sum(energy), 2) AS energy_kwh
      FROM report_usage GROUP BY 1, 2, 3)
WHERE energy_kwh > 0
QUALIFY rank <= 5
