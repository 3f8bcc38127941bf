"""Validation rules and error messages for loss reports."""

from __future__ import annotations

from dataclasses import dataclass

from fieldtoll.functions.numbers import plain_decimal
from fieldtoll.functions.text import literal
from fieldtoll.schemas import AREA_COLUMNS, END, GRAND_TOTAL, PLACE_COLUMNS, START_DATE

SEPARATOR = "; "
AREA_TOLERANCE = 0.01


@dataclass(frozen=True)
class ValidationRule:
    """A SQL failure condition and an error message template (`wording`) formatted with `values`.

    Stored messages may be edited manually, so they are matched to a rule by its `marker` substring.
    """

    fails_if: str
    wording: str
    marker: str
    values: tuple[str, ...] = ()

    @property
    def message(self) -> str:
        arguments = ", ".join([literal(self.wording), *self.values])
        return f"if({self.fails_if}, format_string({arguments}), NULL)"


_PARTIAL, _TOTALLY, _TOTAL = AREA_COLUMNS

# Listed in reporting order. Keep the messages stable: the quarantine is grouped and searched by them.
RULES = {
    "province": ValidationRule(
        fails_if="province IS NULL",
        wording="Missing essential field (province).",
        marker="Missing essential field (province)",
    ),
    "municipality": ValidationRule(
        fails_if="municipality IS NULL",
        wording="Missing essential field (municipality).",
        marker="Missing essential field (municipality)",
    ),
    "year": ValidationRule(
        fails_if="stated_year IS NULL",
        wording="Original Year column is not a valid number: '%s'",
        marker="Original Year column is not",
        values=("coalesce(year_original, 'nan')",),
    ),
    "date": ValidationRule(
        fails_if=f"{START_DATE} IS NULL",
        wording="Unparseable date: '%s'%s",
        marker="Unparseable date",
        values=(
            "coalesce(concat(native_date, ' 00:00:00'), date_range_str, 'nan')",
            """if(sanitation_remarks RLIKE 'Invalid|Ambiguous|differs significantly',
                concat(' (', sanitation_remarks, ')'), '')""",
        ),
    ),
    "total": ValidationRule(
        fails_if=f"{GRAND_TOTAL} = 0",
        wording="Missing or zero Grand Total for PHP loss.",
        marker="Missing or zero Grand Total",
    ),
    "code": ValidationRule(
        fails_if="psgc_code IS NULL AND province IS NOT NULL AND municipality IS NOT NULL",
        wording="PSGC code not found for province/municipality: '%s' / '%s'.",
        marker="PSGC code not found",
        values=PLACE_COLUMNS,
    ),
    "order": ValidationRule(
        fails_if=f"{START_DATE} > {END}",
        wording="Date range invalid: Start date (%s) is after end date (%s).",
        marker="Date range invalid",
        values=(f"string({START_DATE})", f"string({END})"),
    ),
    "area": ValidationRule(
        fails_if=f"""greatest({_PARTIAL}, {_TOTALLY}) > 0 AND {_TOTAL} > 0
            AND abs({_PARTIAL} + {_TOTALLY} - {_TOTAL}) >= {AREA_TOLERANCE}""",
        wording="Area inconsistency: Partial(%s) + Totally(%s) != Total(%s).",
        marker="Area inconsistency",
        values=tuple(map(plain_decimal, AREA_COLUMNS)),
    ),
}


def error_reason(check_codes: bool = True) -> str:
    """Return SQL concatenating the errors of a cleaned, dated and coded row; empty if it is valid."""
    messages = [
        rule.message for name, rule in RULES.items() if check_codes or name != "code"
    ]
    return f"concat_ws({literal(SEPARATOR)}, {', '.join(messages)})"


def failed_rules(reason: str) -> str:
    """Return SQL for the names of the rules matched in a stored `reason`, or `other` if none."""
    rule_matches = ", ".join(
        f"if(contains({reason}, {literal(rule.marker)}), '{name}', NULL)"
        for name, rule in RULES.items()
    )
    return f"split(coalesce(nullif(concat_ws(',', {rule_matches}), ''), 'other'), ',')"


def failed_only_on_code(reason: str) -> str:
    """Return a SQL predicate for whether a failed PSGC code lookup is the first and only error."""
    code_marker, order_marker, area_marker = (
        RULES[name].marker for name in ("code", "order", "area")
    )
    return f"""startswith({reason}, {literal(code_marker)})
        AND NOT contains({reason}, {literal(SEPARATOR + order_marker)})
        AND NOT contains({reason}, {literal(SEPARATOR + area_marker)})"""
