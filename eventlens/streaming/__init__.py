"""Structured Streaming jobs: landing, quarantine, windowed rollups and per-batch checks."""
