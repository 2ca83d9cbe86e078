"""Declared schemas, table readers and versioned table writers."""
