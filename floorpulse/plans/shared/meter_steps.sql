-- uses: meter_entries
SELECT device_eam_code, ts_ms, meter_id, kwh IS NOT NULL AS metered,
       kwh - lag(kwh IGNORE NULLS) OVER meter AS energy,
       air - lag(air IGNORE NULLS) OVER meter AS air,
       water - lag(water IGNORE NULLS) OVER meter AS water
FROM (SELECT device_eam_code, ts_ms, meter_id, place,
             if(isfinite(activeEnergy), activeEnergy, NULL) AS kwh,
             if(isfinite(air), air, NULL) AS air, if(isfinite(water), water, NULL) AS water
      FROM meter_entries)
WINDOW meter AS (PARTITION BY device_eam_code, meter_id ORDER BY ts_ms, place)
