-- uses: timed_messages
SELECT msg_id, device_eam_code, epoch_ms(window_end_ms - 30000) AS window_start, ts_ms,
       (row_number() OVER (w ORDER BY ts_ms, uuid NULLS FIRST, msg_id))::INT AS seq,
       (row_number() OVER (w ORDER BY arrived_at, msg_id))::INT AS arrival_seq
FROM timed_messages
WINDOW w AS (PARTITION BY device_eam_code, window_end_ms)
