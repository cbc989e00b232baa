SELECT * FROM point_readings WHERE abs(ts_ms::HUGEINT * 1000 - epoch_us(arrived_at)) <= 3600000000
