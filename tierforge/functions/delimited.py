"""Strict validation and parsing of CSV lines. Arguments and results are SQL expressions.

Spark's CSV reader repairs stray quotes and skips blank lines, so it cannot report which lines are malformed.
"""

from collections.abc import Sequence

from tierforge.functions.sql_text import literal

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive quantifiers keep
# matching linear and avoid stack overflows on long fields.
_ANY_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def line_matches(line: str, patterns: Sequence[str | None]) -> str:
    """Check that a line is correctly quoted and has one matching field per regex. None matches any field."""
    field_patterns = [
        _ANY_FIELD_PATTERN if pattern is None else f'{pattern}|"(?:{pattern})"'
        for pattern in patterns
    ]
    line_pattern = r"\A" + ",".join(f"(?:{field})" for field in field_patterns) + r"\z"
    return f"{line} RLIKE {literal(line_pattern)}"


def split_fields(line: str) -> str:
    """Split a correctly quoted line into fields, preserving their quotes."""
    quote_aware_split = (
        f"regexp_extract_all({line} || ',', {literal(f'({_ANY_FIELD_PATTERN}),')}, 1)"
    )
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ',', -1))"""


def unquote_field(field: str) -> str:
    """Strip a field's enclosing quotes and unescape inner ones. Empty fields become null."""
    content = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN startswith({field}, '"') THEN {content} ELSE {field} END"""
