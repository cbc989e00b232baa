-- uses: timed_messages
SELECT msg_id, device_eam_code, ts_ms, epoch_ms(window_end_ms) AS window_end,
       high_mark - window_end_ms - 10000 AS missed_by_ms
FROM timed_messages
WHERE high_mark >= window_end_ms + 10000
