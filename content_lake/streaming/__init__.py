"""Structured Streaming jobs: change detection, silver appends and live topic counts."""
