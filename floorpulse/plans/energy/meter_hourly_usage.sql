-- uses: meter_steps
SELECT device_eam_code, meter_id, epoch_ms(ts_ms // 3600000 * 3600000) AS hour_start,
       sum(greatest(energy, 0)) AS energy_kwh, sum(greatest(air, 0)) AS air,
       sum(greatest(water, 0)) AS water, count(*) FILTER (energy < 0) AS energy_resets
FROM meter_steps
GROUP BY ALL
