"""Structured Streaming jobs: description features and request scoring as data arrives."""
