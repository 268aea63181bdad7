"""Batch jobs that compose operators, validate the results and publish them to a directory."""
