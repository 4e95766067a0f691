"""Structured Streaming jobs for live monitors, logged scores and newly exported files."""
