"""Helpers for free text and report files. Functions take and return SQL expressions."""


def string_literal(value: str) -> str:
    """Build a SQL string literal from a data value, hex-encoded so that nothing needs escaping."""
    return f"CAST(X'{value.encode().hex()}' AS string)"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, r'(?U)\A\s+|\s+\z', '')"


def normalize_statement(text: str) -> str:
    """Lowercase the text, collapse runs of ASCII whitespace to a single space, and trim it."""
    return rf"trim(regexp_replace(lower({text}), r'\s+', ' '))"


def words(text: str) -> str:
    """Tokenize the text into case-folded runs of letters and digits, preserving order."""
    return rf"regexp_extract_all(lower(upper({text})), r'[\p{{L}}\p{{N}}]+', 0)"


def decode_report(content: str) -> str:
    """Decode file bytes and normalize CRLF and CR to LF; return null if empty or not valid UTF-8."""
    text = f"try_validate_utf8(CAST({content} AS string))"
    return rf"CASE WHEN length({content}) > 0 THEN regexp_replace({text}, r'\r\n?', '\n') END"
