"""SQL expression builders for text and for arrays of words or lines.

Spark evaluates lambdas in interpreted mode, where `slice` copies the entire input array. To keep
runtime linear in text length, lambdas in this package index into long arrays instead of slicing.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from fieldtoll.core.columns import quoted
from fieldtoll.functions.steps import bind_steps
from fieldtoll.functions.text import literal


def let(body: str, /, **values: str) -> str:
    """Bind named values for use in `body`, evaluating each once. A value may reference earlier ones.

    An intermediate column would not work: Catalyst inlines its expression into filters and lambdas,
    where it is re-evaluated for every element.
    """
    return bind_steps(values, body)


def text_or_empty(column: str) -> str:
    """Cast the named column to string, replacing null with an empty string."""
    return f"coalesce(CAST({quoted(column)} AS string), '')"


def ascii_lower(text: str) -> str:
    """Lowercase only the ASCII letters in `text`, regardless of locale."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def all_matches(text: str, pattern: str) -> str:
    """Extract all matches of the Java regular expression `pattern` from `text`, in order."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def split_lines(text: str) -> str:
    """Split `text` on line feeds. An empty string yields one empty line."""
    return f"split({text}, '\\n', -1)"


def index_range(start: str, stop: str) -> str:
    """Generate the integers in `[start, stop)`. Requires `stop >= start`."""
    return f"slice(sequence({start}, {stop}), 1, ({stop}) - ({start}))"


def drop_last(values: str, count: int) -> str:
    """Drop the last `count` elements of `values`, returning an empty array if none remain."""
    return f"slice({values}, 1, greatest(size({values}) - {count}, 0))"
