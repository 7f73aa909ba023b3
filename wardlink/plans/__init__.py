"""The cohort build pipeline, its stages, and its output tables and extracts."""
