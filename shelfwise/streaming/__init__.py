"""Structured Streaming jobs over the metric log and run events."""
