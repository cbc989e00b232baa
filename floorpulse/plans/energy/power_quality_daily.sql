-- uses: meter_entries
SELECT device_eam_code, meter_id, day, count(*) AS entries,
       min(list_min(volts)) AS min_voltage, max(list_max(volts)) AS max_voltage,
       count(*) FILTER (list_min(volts) < 360) AS sags,
       max(unbalanceVoltage) FILTER (isfinite(unbalanceVoltage)) AS max_voltage_unbalance,
       max(unbalanceCurrent) FILTER (isfinite(unbalanceCurrent)) AS max_current_unbalance,
       avg(powerFactorTotal) FILTER (isfinite(powerFactorTotal)) AS mean_power_factor
FROM (SELECT *, [v FOR v IN [voltageL1L2, voltageL2L3, voltageL3L1] IF isfinite(v)] AS volts FROM meter_entries)
GROUP BY ALL
