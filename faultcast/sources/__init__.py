"""Scans, side tables, stores and sinks."""
