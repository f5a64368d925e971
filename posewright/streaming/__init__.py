"""Structured Streaming jobs that incrementally update features, predictions and scores."""
