"""Readers and writers: landed tables, NDJSON lines, rosters, manifests, search pages."""
