"""Expressions and regex patterns for parsing lines, whitespace and numbers."""

from barsignal.functions.sql import literal

#: Regular expression for an ASCII decimal number with optional sign, decimal point and exponent.
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

#: Regular expression for a line ending: CRLF, a lone CR or LF.
LINE_BREAK = r"(?:\r\n?+|\n)"

# The code points with Unicode's White_Space property.
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(''.join(map(chr, _WHITE_SPACE)))})"


def split_lines(text: str) -> str:
    """Split text into an array of lines. A trailing line break does not add an empty line."""
    return all_matches(text, rf"(?!\z)([^\r\n]*+){LINE_BREAK}?")


def all_matches(text: str, pattern: str) -> str:
    """Extract the first capture group of every match into an array."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 1)"


def first_match(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match, or null if there is no match or the group is empty."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, {group}), '')"
