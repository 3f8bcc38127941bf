"""SQL expressions for parsing CSV text.

Fields are comma-delimited. A field is quoted only if it starts with a quote, and may then contain
commas, doubled quotes and line breaks. Possessive quantifiers keep matching linear and avoid stack
overflows on long fields.
"""

from __future__ import annotations

from fieldtoll.functions.text import literal, matches, regex_replace

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_OPENING_QUOTE = r'"(?<![^,\r\n]")'
_LITERAL_QUOTE = r'"(?<=[^,\r\n]")'
_QUOTED = rf'{_OPENING_QUOTE}{_INSIDE_QUOTES}"?'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED}|")++'
_BALANCED_QUOTES = (
    rf'\A(?:[^"]++|{_OPENING_QUOTE}{_INSIDE_QUOTES}"|{_LITERAL_QUOTE})*+\z'
)
_COMMA_AND_FIELD = rf',((?:"{_INSIDE_QUOTES}"?)?+[^,]*+)'
_QUOTED_START = rf'\A"({_INSIDE_QUOTES})"'


def split_records(text: str) -> str:
    """Split CSV text into an array of raw records, including the header but not empty lines."""
    return f"regexp_extract_all({text}, {literal(_RECORD)}, 0)"


def has_balanced_quotes(text: str) -> str:
    """Check whether every quoted field in `text` is closed."""
    return matches(text, _BALANCED_QUOTES)


def field_count(record: str) -> str:
    """Count the fields in a raw CSV record."""
    return f"size(split({regex_replace(record, _QUOTED)}, ','))"


def split_fields(record: str) -> str:
    """Split a raw CSV record into an array of unquoted fields."""
    raw_fields = (
        f"regexp_extract_all(concat(',', {record}), {literal(_COMMA_AND_FIELD)}, 1)"
    )
    inside_quotes = (
        f"""replace(regexp_extract(field, {literal(_QUOTED_START)}, 1), '""', '"')"""
    )
    after_quotes = regex_replace("field", _QUOTED_START)
    unquoted = f"""if(startswith(field, '"'), concat({inside_quotes}, {after_quotes}), field)"""
    parsed_fields = f"transform({raw_fields}, field -> {unquoted})"
    return f"""if(contains({record}, '"'), {parsed_fields}, split({record}, ','))"""
