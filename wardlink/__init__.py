"""Multimodal heart-disease cohorts from raw hospital tables, built with Spark."""

__version__ = "0.1.0"
