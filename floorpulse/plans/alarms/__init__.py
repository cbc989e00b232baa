"""Raising, routing and analysing alarms."""
