"""Structured Streaming jobs: the live forms of the batch operators."""
