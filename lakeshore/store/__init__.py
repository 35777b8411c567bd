"""Sinks: layered lakehouse tables, the audit log and versioned tables."""
