SELECT DISTINCT *,
       CASE WHEN regexp_full_match(alarm_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND alarm_time >= '0001'
            THEN epoch_ms(try_strptime(alarm_time, '%Y-%m-%d %H:%M:%S')) END AS text_ms,
       if(regexp_full_match(alarm_time, '[1-9]\d{12}'), try_cast(alarm_time AS BIGINT), text_ms) AS alarm_ms
FROM alarm_records
