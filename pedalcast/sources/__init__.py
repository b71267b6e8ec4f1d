"""Readers and writers for landing zones, ZIP archives, file formats and published tables."""
