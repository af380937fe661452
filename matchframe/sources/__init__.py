"""Scans of landed payload tables and their parsers."""
