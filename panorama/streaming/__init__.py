"""Structured Streaming jobs that keep monthly panels and the feature table current."""
