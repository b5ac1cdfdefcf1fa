"""Readers of the telemetry tables and raw formats, and the sinks of the serving layers."""
