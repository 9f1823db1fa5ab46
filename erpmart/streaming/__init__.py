"""Structured Streaming jobs that keep staged and stock tables current."""
