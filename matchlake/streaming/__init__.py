"""Structured Streaming jobs: incremental loads that survive stops and restarts."""
