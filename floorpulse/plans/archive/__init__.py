"""Ordering, whitelisting and archiving device messages."""
