-- uses: timed_messages, listings
SELECT unnest(['archive', 'relational', 'compute']) AS output, *
FROM (
  SELECT msg_id, device_eam_code, epoch_ms(window_end_ms - 30000) AS window_start, seq::INT AS seq,
         [upper(e.key) FOR e IN entries IF list_contains(listed, upper(e.key))] AS points,
         (len(entries) - len(points))::INT AS blanked
  FROM (SELECT *, row_number() OVER (PARTITION BY device_eam_code, window_end_ms
                                     ORDER BY ts_ms, uuid NULLS FIRST, msg_id) AS seq
        FROM timed_messages WHERE coalesce(high_mark < window_end_ms + 10000, true))
  JOIN listings USING (msg_id))
