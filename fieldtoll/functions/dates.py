"""SQL expressions for building and parsing dates. Invalid dates return null instead of raising."""

from __future__ import annotations

from fieldtoll.functions.text import literal, matches

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def month_start(year: str, month_name: str) -> str:
    """Return the first day of a month, given its full English name (case-insensitive)."""
    map_entries = ", ".join(
        f"'{name}', {number}" for number, name in enumerate(MONTHS, start=1)
    )
    return f"make_date({_int_in_range(year, 1, 9999)}, map({map_entries})[lower({month_name})], 1)"


def day_in_month(first_day: str, day: str) -> str:
    """Return the date of `day` in the month starting on `first_day`, or null if out of range."""
    return f"date_add({first_day}, {_int_in_range(day, 1, f'day(last_day({first_day}))')} - 1)"


def parse_iso_date(text: str) -> str:
    """Parse `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss` as a date, returning null if invalid."""
    return (
        f"try_cast(if({matches(text, _ISO_DATE)}, substr({text}, 1, 10), NULL) AS date)"
    )


def parse_date_with_fallback(text: str, fallback_format: str | None = None) -> str:
    """Parse `text` with `parse_iso_date`, then try the Spark datetime pattern `fallback_format`."""
    if not fallback_format:
        return parse_iso_date(text)
    return f"coalesce({parse_iso_date(text)}, try_to_date({text}, {literal(fallback_format)}))"


def months_spanned(start: str, end: str) -> str:
    """Return the first day of each calendar month from `start` to `end`, inclusive."""
    return f"sequence(trunc({start}, 'month'), trunc({end}, 'month'), INTERVAL 1 MONTH)"


def _int_in_range(number: str, low: int, high: int | str) -> str:
    return f"int(if({number} >= {low} AND {number} <= {high}, {number}, NULL))"
