"""Readers and writers for archives, GTFS feed folders, tables, CSV and JDBC."""
