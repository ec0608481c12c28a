"""Regression model training, validation, tuning, scoring and persistence."""
