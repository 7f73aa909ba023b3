"""Column expressions for clinical timestamps, diagnosis codes and report text."""
