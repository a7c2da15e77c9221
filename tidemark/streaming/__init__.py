"""Structured Streaming jobs: consume landed rows, load or aggregate them, stop when caught up."""
