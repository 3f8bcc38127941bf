"""SQL expressions for cleaning manually entered text."""

from __future__ import annotations

from collections.abc import Iterable

# All Unicode White_Space characters, without the four extra control codes that `isspace` accepts.
WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def literal(value: str) -> str:
    """Quote `value` as a SQL string literal, escaping backslashes, quotes and `${` variables."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def literal_array(values: Iterable[str]) -> str:
    """Build an array of string literals, typed as `array<string>` even when empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def matches(text: str, pattern: str) -> str:
    """Check whether `text` contains a match for the Java regex `pattern`."""
    return f"regexp_like({text}, {literal(pattern)})"


def regex_extract(text: str, pattern: str) -> str:
    """Extract the first capture group of the Java regex `pattern`; null if empty or unmatched."""
    return null_if_in(f"regexp_extract({text}, {literal(pattern)}, 1)", "")


def regex_replace(text: str, pattern: str, replacement: str = "") -> str:
    """Replace every match of the Java regex `pattern` in `text`."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace, including tabs, line breaks and non-breaking spaces."""
    # Fast path: checking that there is nothing to trim is several times faster than a full trim.
    is_trimmed = f"least({text}, substr({text}, -1)) >= '!' AND length({text}) = octet_length({text})"
    return f"if({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def normalize_whitespace(text: str) -> str:
    """Trim `text` and collapse each run of whitespace to a single space."""
    collapsed = regex_replace(text, r"(?U)\s+", " ")
    return f"trim({collapsed})"


def null_if_in(text: str, *placeholders: str) -> str:
    """Replace `text` with null if it equals any of the placeholders."""
    for placeholder in placeholders:
        text = f"nullif({text}, {literal(placeholder)})"
    return text


def upper_cased(text: str) -> str:
    """Uppercase `text` without trimming, matching how the dashboard compares names."""
    return f"upper({text})"


def label(text: str) -> str:
    """Trim and uppercase `text` for name comparisons outside the dashboard."""
    return upper_cased(trim_whitespace(text))


def sheet_label(cell: str) -> str:
    """Normalize a sheet cell with `label`, treating blanks and `nan` from other tools as null."""
    return null_if_in(label(cell), "", "NAN")


def known_label(text: str) -> str:
    """Normalize a value with `label`, treating blanks and a lenient import's `Unknown` as null."""
    return null_if_in(label(text), "", "UNKNOWN")


def strip_code_prefix(text: str) -> str:
    """Remove one leading catalogue code, e.g. `01 - RICE` becomes `RICE`."""
    return regex_replace(text, r"(?U)\A\s*+[0-9]++\s*+-\s*+")


def code_digits(code: str) -> str:
    """Normalize a code that may have been cast to a number: `001510000.0` becomes `1510000`."""
    return null_if_in(regex_replace(trim_whitespace(code), r"\A0+(?=[0-9])|\.0*\z"), "")


def is_non_empty(cell: str) -> str:
    """Check whether a cell is non-empty, counting whitespace as content. Never returns null."""
    return f"coalesce({cell} != '', false)"
