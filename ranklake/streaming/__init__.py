"""Structured Streaming jobs. Each resumes from its checkpoint and returns the started query."""
