-- uses: elements
SELECT *, epoch_ms(ts_ms)::DATE AS day
FROM elements
WHERE device_eam_code <> '' AND ts_ms BETWEEN 1000000000000 AND 9999999999999
QUALIFY row_number() OVER (PARTITION BY device_eam_code, ts_ms ORDER BY msg_id DESC, position DESC) = 1
