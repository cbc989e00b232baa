"""Declared schemas and connectors for files, Kafka and JDBC."""
