"""Structured Streaming pipelines over the rating log and raw rating files."""
