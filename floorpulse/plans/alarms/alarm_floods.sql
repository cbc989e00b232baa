-- uses: alarms
WITH loaded AS (
  SELECT *, count(*) OVER (PARTITION BY keycode ORDER BY alarm_ms RANGE 599999 PRECEDING) AS alarm_load
  FROM alarms)
SELECT keycode, epoch_ms(min(alarm_ms)) AS start_time, epoch_ms(max(alarm_ms)) AS end_time,
       count(*) AS alarms, max(alarm_load) AS peak_load
FROM (SELECT *, count_if(alarm_load < 10) OVER (PARTITION BY keycode ORDER BY alarm_ms) AS calm_so_far
      FROM loaded)
WHERE alarm_load >= 10
GROUP BY keycode, calm_so_far
