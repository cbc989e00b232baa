"""Models trained on machine reports."""
