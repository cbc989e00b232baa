"""Analytics over stored telemetry. Each analysis takes DataFrames and returns a DataFrame."""
