"""Structured Streaming jobs that keep checks and current-state tables up to date as rows arrive."""
