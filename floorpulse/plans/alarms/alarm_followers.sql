-- uses: alarms
SELECT first_alarm_id, next_alarm_id, count(*) AS followed, count(DISTINCT keycode) AS devices,
       count(*) / (SELECT count(*) FROM alarms WHERE alarm_id = first_alarm_id) AS confidence
FROM (SELECT DISTINCT keycode, a.alarm_ms, a.alarm_id AS first_alarm_id, b.alarm_id AS next_alarm_id
      FROM alarms a JOIN alarms b USING (keycode)
      WHERE a.alarm_id <> b.alarm_id AND b.alarm_ms - a.alarm_ms BETWEEN 1 AND 60000)
GROUP BY first_alarm_id, next_alarm_id
