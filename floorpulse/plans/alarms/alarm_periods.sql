-- uses: timed_alarm_records
SELECT rule_rowkey, record_id AS uuid, alarm_time AS start_time,
       strftime(epoch_ms(text_ms) + INTERVAL 10 HOURS, '%Y-%m-%d %H:%M:%S') AS end_time,
       alarm_system, alarm_id, alarm_id_name
FROM timed_alarm_records
WHERE rule_rowkey <> '' AND text_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rule_rowkey ORDER BY msg_id DESC) = 1
