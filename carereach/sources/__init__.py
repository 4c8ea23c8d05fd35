"""Readers and writers for input tables, raw files, GeoJSON layers and job outputs."""
