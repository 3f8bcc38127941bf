"""Propose event periods for date cells that the sanitizer rejects.

Each rejected value is rewritten into a format the sanitizer supports and parsed again, so proposals
pass the same validation as any other date. Each proposal lists the repairs applied and is intended
for manual review.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from fieldtoll.core.columns import derive, add_pushdown_barrier, add_missing_columns
from fieldtoll.functions.dates import MONTHS, day_in_month
from fieldtoll.functions.text import (
    regex_extract,
    literal,
    literal_array,
    matches,
    regex_replace,
    normalize_whitespace,
)
from fieldtoll.operators.intervals import HAS_PERIOD
from fieldtoll.operators.periods import STATED_YEAR, with_periods
from fieldtoll.schemas import END, START_DATE

RAW_DATE_COLUMNS = ("year_original", "native_date", "date_range_str", "arrived_at")
IS_REJECTED_DATE = f"""date_range_str IS NOT NULL AND native_date IS NULL
    AND ({HAS_PERIOD}) IS NOT TRUE"""

# An inverted range is treated as a month or year rollover only if the result is at most this long.
MAX_DAYS_ACROSS_MONTH_END = 14
MAX_DAYS_ACROSS_YEAR_END = 275

_REWRITES = (
    "dash",
    "week",
    "ordinal",
    "short_month",
    "day_first",
    "time_dropped",
    "numeric",
)
_OTHER_DASHES = r"[\p{Pd}\x{2212}~]| (?:until|till|through|thru) "
_WEEK = r"\A[1-4](?:st|nd|rd|th) week of ([a-z]++)\.?"
_ORDINAL = r"(?<=[0-9])(?:st|nd|rd|th)\b(?: of\b)?"
_DOT_AFTER_WORD = r"(?<=[a-z]{3})\."
_WORD_BOUNDARY = r"\b"
_DAY_FIRST = (
    r"(?<![0-9a-z])(?<![a-z]{3} )([0-9]{1,2}(?: ?- ?[0-9]{1,2})?) ([a-z]{3,})\b"
)
_DATE_WITH_TIME = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})[ t][0-9:.]+z?\z"
_YEAR_FIRST = r"\A([0-9]{4})[/.]([0-9]{1,2})[/.]([0-9]{1,2})\z"
_NUMERIC = r"\A[0-9]{1,2}([/.-])[0-9]{1,2}\1(?:[0-9]{2}){1,2}\z"
_SINGLE_YEAR = r"\A[^0-9]*+([0-9]{4})[^0-9]*+\z"


def recover_dates(raw_rows: DataFrame) -> DataFrame:
    """Return one row per unparseable or inverted date string, with proposed dates where possible.

    `repairs` lists the fixes applied. `ambiguous` flags values with more than one interpretation: a
    numeric date that is also valid day-first, or a range whose year could belong to either endpoint
    or conflicts with the Year cell. If there is no proposal, the dates are null and `repairs` is empty.
    """
    raw_dates = add_missing_columns(raw_rows, arrived_at="timestamp_ntz").select(
        "row_id", *RAW_DATE_COLUMNS
    )
    rejected = with_periods(raw_dates).filter(IS_REJECTED_DATE)
    output_cols = ("row_id", "date_range_str", START_DATE, END, "repairs", "ambiguous")
    return with_proposed_dates(rejected).select(*output_cols)


def with_proposed_dates(rejected: DataFrame) -> DataFrame:
    """Set the start and end dates to their proposed values, and add `repairs` and `ambiguous`."""
    reparsed = _fix_calendar_rollover(
        _align_to_explicit_year(with_periods(_apply_date_rewrites(rejected)))
    )
    return derive(
        add_pushdown_barrier(reparsed, START_DATE, END, "repairs", "ambiguous"),
        {
            "date_range_str": "as_typed",
            START_DATE: f"if({HAS_PERIOD}, {START_DATE}, NULL)",
            END: f"if({HAS_PERIOD}, {END}, NULL)",
            "repairs": f"if({HAS_PERIOD}, repairs, array())",
            "ambiguous": f"coalesce({HAS_PERIOD} AND ambiguous, false)",
        },
    )


def _apply_date_rewrites(rejected: DataFrame) -> DataFrame:
    """Apply each rewrite to `date_range_str` in order, recording those that changed it in `repairs`.

    If the date has no year, it may also be extracted from a Year cell such as `CY 2019`.
    """
    year_last = regex_replace("time_dropped", _YEAR_FIRST, "$2/$3/$1")
    date_parts = (
        f"if({matches(year_last, _NUMERIC)}, split({year_last}, '[/.-]'), NULL)"
    )
    first, second, year = (f"get(digits, {index})" for index in range(3))
    # Assume month-first order unless the first number is greater than 12.
    long_form_date = f"""concat(
        get({literal_array(MONTHS)}, if({first} > 12, {second}, {first}) - 1), ' ',
        if({first} > 12, {first}, {second}), ' ',
        if({year} < 100, {year} + 2000, {year}))"""
    week_end = "7 * find_in_set(left(dash, 1), '1,2,3,4')"
    week_range = f"concat('$1 ', {week_end} - 6, '-', {week_end})"
    extracted_year = regex_extract("replace(year_original, ',')", _SINGLE_YEAR)
    is_year_missing = f"{STATED_YEAR} IS NULL AND NOT {matches('numeric', '[0-9]{4}')}"
    step_cols = ["tidied", *_REWRITES]
    repair_exprs = [
        f"if({new} != {old}, '{new}', NULL)" for old, new in pairwise(step_cols)
    ]
    repair_exprs.append("if(year_cell IS NULL, NULL, 'year_cell')")
    rewritten = derive(
        rejected,
        {
            "as_typed": "date_range_str",
            "tidied": f"lower({normalize_whitespace('date_range_str')})",
        },
        {"dash": regex_replace("tidied", _OTHER_DASHES, "-")},
        {"week": f"regexp_replace(dash, {literal(_WEEK)}, {week_range})"},
        {"ordinal": regex_replace("week", _ORDINAL)},
        {"short_month": _expand_month_names("ordinal")},
        {"day_first": regex_replace("short_month", _DAY_FIRST, "$2 $1")},
        {"time_dropped": regex_replace("day_first", _DATE_WITH_TIME, "$1")},
        {"digits": f"CAST({date_parts} AS array<int>)"},
        {"numeric": f"coalesce({long_form_date}, time_dropped)"},
        {"year_cell": f"if({is_year_missing}, {extracted_year}, NULL)"},
        {
            "date_range_str": "numeric",
            "year_original": "coalesce(year_cell, year_original)",
            "repairs": f"array_compact(array({', '.join(repair_exprs)}))",
            "ambiguous": f"""greatest({first}, {second}) <= 12 AND {first} != {second}
                AND {year_last} = time_dropped""",
        },
    )
    results = rewritten.drop(*step_cols, "digits", "year_cell")
    return add_pushdown_barrier(
        results, "date_range_str", "year_original", "repairs", "ambiguous"
    )


def _expand_month_names(text: str) -> str:
    spaced = regex_replace(text, r"(?<=[a-z]{3})\.?(?=[0-9])", " ")
    words = (
        f"split({regex_replace(spaced, _DOT_AFTER_WORD)}, {literal(_WORD_BOUNDARY)})"
    )
    full_names = {month[:length]: month for month in MONTHS for length in (3, 4)}
    entries = ", ".join(
        f"'{abbreviation}', '{month}'" for abbreviation, month in full_names.items()
    )
    return f"array_join(transform({words}, word -> coalesce(map({entries})[word], word)), '')"


def _align_to_explicit_year(parsed: DataFrame) -> DataFrame:
    """Straighten `February to June 2010` where the start has borrowed a later Year cell."""
    year_diff = f"(year({START_DATE}) - year({END}))"
    needs_shift = (
        f"{year_diff} > 0 AND NOT contains(date_range_str, string(year({START_DATE})))"
    )
    aligned = derive(
        parsed,
        {
            START_DATE: f"if({needs_shift}, add_months({START_DATE}, -12 * {year_diff}), {START_DATE})",
            "repairs": f"if({needs_shift}, array_append(repairs, 'written_year'), repairs)",
            "ambiguous": f"ambiguous OR {needs_shift}",
        },
    )
    return add_pushdown_barrier(aligned, START_DATE, "repairs", "ambiguous")


def _fix_calendar_rollover(parsed: DataFrame) -> DataFrame:
    """Fix inverted same-year ranges such as `September 28-2` and `December 27 - January 3`.

    In a year rollover, the parsed year could belong to either endpoint. It is assigned to the end if
    the Year cell gives an earlier year. Otherwise the range is ambiguous, and the year is assigned
    to the start unless that would put the start after the sheet's arrival time.
    """
    next_month = f"add_months(trunc({END}, 'month'), 1)"
    adjusted_end = f"""CASE
        WHEN crossing = 'month_end' THEN {day_in_month(next_month, f"day({END})")}
        WHEN began_earlier THEN {END}
        WHEN sanitation_remarks RLIKE 'full month|last day' THEN last_day(add_months({END}, 12))
        ELSE add_months({END}, 12) END"""
    max_days = f"if(crossing = 'month_end', {MAX_DAYS_ACROSS_MONTH_END}, {MAX_DAYS_ACROSS_YEAR_END})"
    is_inverted = f"{START_DATE} > {END} AND year({START_DATE}) = year({END})"
    return derive(
        parsed,
        {
            "crossing": f"if(last_day({START_DATE}) = last_day({END}), 'month_end', 'year_end')",
            "stated_earlier": f"(stated_year < year({START_DATE})) IS TRUE",
        },
        {
            "began_earlier": f"crossing = 'year_end' AND (stated_earlier OR {START_DATE} > arrived_at)"
        },
        {
            "new_start": f"add_months({START_DATE}, if(began_earlier, -12, 0))",
            "new_end": adjusted_end,
        },
        {
            "fits": f"{is_inverted} AND datediff(new_end, new_start) + 1 BETWEEN 1 AND {max_days}"
        },
        {
            START_DATE: f"if(fits, new_start, {START_DATE})",
            END: f"if(fits, new_end, {END})",
            "repairs": "if(fits, array_append(repairs, crossing), repairs)",
            "ambiguous": "ambiguous OR fits AND crossing = 'year_end' AND NOT stated_earlier",
        },
    )
