"""Readers and writers for input tables, CSV exports, landing folders and lakehouse tables."""
