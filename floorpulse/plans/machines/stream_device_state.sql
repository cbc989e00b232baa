-- uses: reports
SELECT device_eam_code, epoch_ms(ts_ms) AS report_time, device_code, product_code, machinestatus, production,
       if(isfinite(active_energy), active_energy, NULL) AS active_energy
FROM reports
QUALIFY row_number() OVER (PARTITION BY device_eam_code ORDER BY ts_ms DESC) = 1
