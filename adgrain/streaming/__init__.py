"""Structured Streaming versions of the rollups and of the performance fact."""
