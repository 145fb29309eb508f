"""Readers with explicit schemas, the CSV extract parser, and output tables."""
