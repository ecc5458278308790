"""Structured Streaming versions of the landing loads."""
