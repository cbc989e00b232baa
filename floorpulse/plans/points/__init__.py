"""Point time series."""
