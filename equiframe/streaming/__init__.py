"""Structured Streaming jobs that keep the current versions and the analytical tables up to date."""
