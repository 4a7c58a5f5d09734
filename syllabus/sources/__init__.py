"""Readers and writers for the catalog, linked files and action logs."""
