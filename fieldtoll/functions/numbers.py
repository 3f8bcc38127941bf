"""SQL expressions for parsing, validating, dividing and formatting numbers."""

from __future__ import annotations

from fieldtoll.functions.text import regex_extract, regex_replace

# Spark's built-in cast would also accept `nan`, `inf`, `1d` and hexadecimal.
_DECIMAL = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
_INFINITY = "double('inf')"


def is_finite(value: str) -> str:
    """Check whether `value` is finite. NaN is excluded because Spark orders it above infinity."""
    return f"(abs({value}) < {_INFINITY})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def is_positive(*values: str) -> str:
    """Check whether all `values` are finite and positive. Supports Parquet predicate pushdown."""
    return (
        "("
        + " AND ".join(f"{value} > 0 AND {value} < {_INFINITY}" for value in values)
        + ")"
    )


def zero_if_null(value: str) -> str:
    """Replace null with 0."""
    return f"coalesce({value}, 0)"


def to_number(text: str) -> str:
    """Parse trimmed `text` as a double, returning null unless it is a finite decimal number."""
    # Modulo infinity turns only overflows into NaN. Unlike `finite_or_null`, this parses just once.
    return f"nanvl(double({regex_extract(text, _DECIMAL)}) % {_INFINITY}, NULL)"


def to_grouped_number(text: str) -> str:
    """Parse `text` like `to_number`, allowing commas as thousands separators."""
    return to_number(f"replace({text}, ',')")


def nearest_integer(value: str) -> str:
    """Round half to even and cast to bigint, returning null if out of range."""
    return f"try_cast(rint({value}) AS bigint)"


def at_cents(amount: str) -> str:
    """Round `amount` to two decimals so that summation order does not affect comparisons."""
    return f"round({amount}, 2)"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return f"if({denominator} > 0, try_divide({numerator}, {denominator}), NULL)"


def percentage(numerator: str, denominator: str) -> str:
    """Return `safe_ratio` as a percentage, rounded HALF_UP to two decimals. It may exceed 100."""
    return f"(round({safe_ratio(numerator, denominator)} * 100 * 100) / 100)"


def plain_decimal(value: str) -> str:
    """Format a double in its shortest form without an exponent: `5.0`, `1.25`, `10000000.0`."""
    # The formatter zero-pads the shortest representation, and 340 places cover any double.
    digits = f"trim(TRAILING '0' FROM format_string('%.340f', {value}))"
    fixed_point = regex_replace(digits, r"\.\z", ".0")
    return f"if(contains(string({value}), 'E'), {fixed_point}, string({value}))"
