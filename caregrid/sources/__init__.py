"""Declared schemas, raw-table readers and atomic table publishing."""
