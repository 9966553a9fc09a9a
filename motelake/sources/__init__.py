"""Readers and writers for logs, CSV exports and dataset directories."""
