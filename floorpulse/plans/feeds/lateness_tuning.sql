-- uses: timed_messages
SELECT allowance_seconds, (SELECT count(*) FROM timed_messages) AS messages,
       (SELECT count(*) FROM timed_messages WHERE high_mark >= window_end_ms + allowance_seconds * 1000) AS dropped,
       (SELECT avg(if(high_mark >= window_end_ms + allowance_seconds * 1000, 1, 0))
        FROM timed_messages) AS dropped_share
FROM (SELECT unnest([0, 10, 30, 60, 300, 3600]) AS allowance_seconds)
