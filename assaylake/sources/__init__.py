"""Readers and writers for input tables, lake datasets and binary files."""
