-- uses: sound_readings
SELECT * EXCLUDE (msg_id, position) FROM sound_readings
