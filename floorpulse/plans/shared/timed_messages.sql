-- uses: messages
SELECT *, ts_ms // 30000 * 30000 + 30000 AS window_end_ms,
       max(ts_ms) OVER (ORDER BY epoch_us(arrived_at)
                        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
FROM messages
WHERE ts_ms BETWEEN 1000000000000 AND 9999999999999
