"""Energy, production and power quality."""
