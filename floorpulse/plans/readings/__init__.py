"""Loading machine reports and point messages into tables."""
