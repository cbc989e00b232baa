-- uses: reports
SELECT device_eam_code, epoch_ms(ts_ms) AS valid_from,
       epoch_ms(lead(ts_ms) OVER (PARTITION BY device_eam_code ORDER BY ts_ms)) AS valid_to,
       device_code, plant_code, proline_code, product_code
FROM (SELECT *, [device_code, plant_code, proline_code, product_code] AS tracked FROM reports
      QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY device_eam_code ORDER BY ts_ms))
