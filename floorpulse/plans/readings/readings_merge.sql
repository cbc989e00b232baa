-- uses: sound_readings
SELECT * EXCLUDE (position)
FROM sound_readings
WHERE uuid <> ''
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY msg_id DESC, position DESC) = 1
