-- uses: report_usage
SELECT *, energy_kwh / nullif(units, 0) AS kwh_per_unit,
       sum(energy_kwh) OVER fleet / nullif(sum(units) OVER fleet, 0) AS fleet_kwh_per_unit
FROM (SELECT coalesce(plant_code, '') AS plant_code, coalesce(machinetype_code, '') AS machinetype_code,
             coalesce(product_code, '') AS product_code, sum(made)::BIGINT AS units, sum(energy) AS energy_kwh
      FROM report_usage WHERE metered GROUP BY 1, 2, 3)
WINDOW fleet AS (PARTITION BY machinetype_code, product_code)
