"""Reusable DataFrame transformations that process all cases at once."""
