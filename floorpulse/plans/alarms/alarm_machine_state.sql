-- uses: alarms, reports
SELECT keycode, alarm_id, epoch_ms(alarm_ms) AS alarm_at, epoch_ms(ts_ms) AS report_time,
       machinestatus, plant_code, proline_code, product_code
FROM alarms LEFT JOIN reports ON device_eam_code = keycode AND alarm_ms - ts_ms BETWEEN 0 AND 1800000
QUALIFY row_number() OVER (PARTITION BY keycode, alarm_id, alarm_ms ORDER BY ts_ms DESC) = 1
