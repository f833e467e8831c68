"""Sensor telemetry on Spark: ingest, roll up, publish and analyse the readings of a device fleet."""

__version__ = "0.1.0"
