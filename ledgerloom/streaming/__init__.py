"""Structured Streaming jobs over the raw transaction topic. Each resumes from its own checkpoint."""
