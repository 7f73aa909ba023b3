"""Diagnosis code normalization and matching. Functions take and return SQL expressions."""

# An ICD category has three characters; shorter codes do not identify a disease.
STEM_LENGTH = 3


def clean_code(code: str) -> str:
    """Remove dots and uppercase the code. Spaces are not trimmed, so a padded code matches nothing."""
    return f"upper(replace({code}, '.', ''))"


def code_stem(code: str) -> str:
    """Return the three-character category, or the whole cleaned code if it is shorter."""
    return f"substr({clean_code(code)}, 1, {STEM_LENGTH})"


def starts_in_range(code: str, low: str, high: str) -> str:
    """Check whether a cleaned code, truncated to the length of `low`, is lexicographically in [`low`, `high`]."""
    prefix = f"substr({code}, 1, length({low}))"
    return f"({prefix} >= {low} AND {prefix} <= {high})"
