"""Structured Streaming jobs that incrementally update cohort tables from incoming feeds."""
