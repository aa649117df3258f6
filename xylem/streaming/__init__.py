"""Structured Streaming jobs: incremental extraction and monthly grid state."""
