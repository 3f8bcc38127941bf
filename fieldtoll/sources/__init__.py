"""Readers and writers: inboxes, CSV, XLSX, GeoJSON, JSON and stored tables."""
