"""Incremental table maintenance and change tracking."""
