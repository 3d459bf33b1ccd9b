"""Structured Streaming utilities shared by the jobs."""
