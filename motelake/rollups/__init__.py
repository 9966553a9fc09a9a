"""Derived tables that are updated incrementally as new readings arrive."""
