"""Readers and writers for the source formats of feeds and lookups."""
