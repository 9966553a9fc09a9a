"""Structured Streaming jobs. Each writes to a stored table and resumes from its checkpoint."""
