"""Fitting, validating, storing and explaining churn models."""
