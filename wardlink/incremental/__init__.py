"""Incremental batch merges that update stored tables without a full rebuild."""
