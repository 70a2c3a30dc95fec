"""Readers for the input tables and parsers for landed responses and files."""
