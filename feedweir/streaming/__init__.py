"""Structured Streaming jobs; each resumes from its checkpoint."""
