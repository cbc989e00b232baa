-- uses: alarms
SELECT *, row_number() OVER ranking AS rank, sum(alarms) OVER ranking / sum(alarms) OVER () AS cumulative_share
FROM (SELECT keycode, alarm_id, count(*) AS alarms, count(*) FILTER (gap <= 60000) AS chatter
      FROM (SELECT *, alarm_ms - lag(alarm_ms) OVER (PARTITION BY keycode, alarm_id ORDER BY alarm_ms) AS gap
            FROM alarms)
      GROUP BY ALL)
WINDOW ranking AS (ORDER BY alarms DESC, keycode, alarm_id)
