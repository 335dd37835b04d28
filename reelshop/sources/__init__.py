"""Declared schemas, table readers and the sinks the jobs write to."""
