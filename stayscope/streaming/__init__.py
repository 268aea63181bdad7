"""Structured Streaming jobs for the scoring request and customer update feeds."""
