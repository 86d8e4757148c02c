"""Structured Streaming jobs: results drops and lap timing rows as they arrive."""
