"""Shared Spark runtime utilities: sessions, scratch storage and file system access."""
