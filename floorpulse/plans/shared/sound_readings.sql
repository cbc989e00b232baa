-- uses: elements
SELECT uuid, device_code, machinestatus::VARCHAR AS machine_state, active_energy, production,
       epoch_ms(ts_ms) AS create_time, msg_id, position
FROM elements
WHERE ts_ms BETWEEN 0 AND 253402300799999 AND production IS NOT NULL AND isfinite(active_energy)
