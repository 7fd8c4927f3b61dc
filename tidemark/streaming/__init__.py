"""Streaming jobs: continuous landing, current-state upserts and monitoring."""
