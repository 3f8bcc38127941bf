import random
from datetime import date, datetime

import pytest

from fieldtoll.analytics.date_recovery import recover_dates
from fieldtoll.schemas import END, START_DATE
from tests.support import build

SINGLE_DAY_REMARK = "Parsed as a single day event."
DAY_RANGE_REMARK = "Parsed from 'Month Day-Day, Year' format."
MONTH_RANGE_REMARK = "Parsed from month-only range; assumed full month coverage."
MONTH_ONLY_REMARK = "Parsed from month-only value; assumed full month."
TIMESTAMP_REMARK = "Parsed from a standard timestamp format."
EXCEL_DATE_REMARK = "Parsed from a native Excel date format."
DATE_RANGE_REMARK = "Parsed as a standard date range."
SAME_MONTH_REMARK = "Parsed as a date range within the same month."
ASSUMED_START_REMARK = "Start date assumed as 1st of month."
ASSUMED_END_REMARK = "End date assumed as last day of month."
MISSING_YEAR_REMARK = (
    "Missing Year column value and could not extract year from date string."
)
YEAR_MISMATCH_REMARK = "Year in {} ({}) differs significantly from Year column ({})."

# (date cell, Year cell, expected period, expected remark)
CASES = [
    (None, "2021", None, None),
    (date(2021, 7, 5), "2021", "2021-07-05 2021-07-05", EXCEL_DATE_REMARK),
    (
        date(2021, 7, 5),
        "2018",
        None,
        YEAR_MISMATCH_REMARK.format("Excel date", 2021, 2018),
    ),
    ("July 5, 2021", "2020.9", "2021-07-05 2021-07-05", SINGLE_DAY_REMARK),
    ("\xa0JULY\t5 - 9,2021\n", "2021", "2021-07-05 2021-07-09", DAY_RANGE_REMARK),
    ("July 20-10, 2021", "2021", "2021-07-20 2021-07-10", DAY_RANGE_REMARK),
    (
        "July 5, 2021",
        "2019",
        None,
        YEAR_MISMATCH_REMARK.format("date string", 2021, 2019),
    ),
    ("July 5, 2021", "2,019", "2021-07-05 2021-07-05", SINGLE_DAY_REMARK),
    (
        "July 5, 2021",
        "-9.2e18",
        None,
        YEAR_MISMATCH_REMARK.format("date string", 2021, -92 * 10**17),
    ),
    ("February 30, 2021", "2015", None, None),
    ("Sept 5, 2021", "2021", None, None),
    ("July-August 2021 (ongoing)", "2021", "2021-07-01 2021-08-31", MONTH_RANGE_REMARK),
    ("November-February 2021", "2021", "2021-11-01 2021-02-28", MONTH_RANGE_REMARK),
    ("February 2020", "2020", "2020-02-01 2020-02-29", MONTH_ONLY_REMARK),
    ("October 2012", "2012", "2012-10-01 2012-10-31", MONTH_ONLY_REMARK),
    ("Summer 2012", "2012", None, None),
    (
        "Summer 2012",
        "2015",
        None,
        YEAR_MISMATCH_REMARK.format("date string", 2012, 2015),
    ),
    ("May 0000", None, None, None),
    ("2021-07-05 13:00:00", None, "2021-07-05 2021-07-05", TIMESTAMP_REMARK),
    ("2021-02-30", "2021", None, "Invalid start month name"),
    ("July 5", "2021", "2021-07-05 2021-07-05", SINGLE_DAY_REMARK),
    ("July 5", "CY 2021", None, MISSING_YEAR_REMARK),
    ("July 5", "1e12", None, "Invalid start month name"),
    ("July", "2021", "2021-07-01 2021-07-01", ASSUMED_START_REMARK),
    ("July 5 TO 9", "2021", "2021-07-05 2021-07-09", SAME_MONTH_REMARK),
    ("July-9", "2021", None, "Ambiguous range (Month to Day)"),
    ("June 5-31", "2021", None, "Ambiguous range (Month to Day)"),
    (
        "March to May 2016",
        None,
        "2016-03-01 2016-05-31",
        f"{ASSUMED_START_REMARK} {ASSUMED_END_REMARK}",
    ),
    (
        "December 25 - January 2, 2020",
        "2019",
        "2019-12-25 2020-01-02",
        DATE_RANGE_REMARK,
    ),
    (
        "December 25 - January 2, 2020",
        "2020",
        "2020-12-25 2020-01-02",
        DATE_RANGE_REMARK,
    ),
    ("February 29 - March 2", "2020", "2020-02-29 2020-03-02", DATE_RANGE_REMARK),
    (
        "May 2015 to June 2018",
        "2015",
        None,
        YEAR_MISMATCH_REMARK.format("date string", "2015-2018", 2015),
    ),
    ("Nov. 8, 2013", "2013", None, "Invalid start month name"),
    ("July 5 - later", "2021", None, "Invalid end month name"),
    (" ", "2021", None, "Invalid start month name"),
]

# (date cell, Year cell, proposed period, repairs applied)
RECOVERY_CASES = [
    ("Nov. 8, 2013", "2013", "2013-11-08 2013-11-08", ["short_month"]),
    ("Sept 5 - Oct 2", "2013", "2013-09-05 2013-10-02", ["short_month"]),
    ("November 14\N{EN DASH}16, 2010", "2010", "2010-11-14 2010-11-16", ["dash"]),
    ("10 October 2010", "2010", "2010-10-10 2010-10-10", ["day_first"]),
    ("28 May - 3 June 2010", "2010", "2010-05-28 2010-06-03", ["day_first"]),
    ("3rd of May 2010", "2010", "2010-05-03 2010-05-03", ["ordinal", "day_first"]),
    ("2nd week of Nov.", "2010", "2010-11-08 2010-11-14", ["week", "short_month"]),
    ("July 2 to 3", "CY 2019", "2019-07-02 2019-07-03", ["year_cell"]),
    ("July 2 to 4", "2018/2019", None, []),
    ("02/01/2010", "2010", "2010-02-01 2010-02-01", ["numeric"]),
    ("25.12.10", "2010", "2010-12-25 2010-12-25", ["numeric"]),
    ("2010/02/01", "2010", "2010-02-01 2010-02-01", ["numeric"]),
    ("2010-01-05 25:61:00", "2010", "2010-01-05 2010-01-05", ["time_dropped"]),
    ("September 28-2, 2014", "2014", "2014-09-28 2014-10-02", ["month_end"]),
    ("December 27 - January 3, 2014", "2014", "2014-12-27 2015-01-03", ["year_end"]),
    ("November-February 2019", "2019", "2019-11-01 2020-02-29", ["year_end"]),
    ("November-February 2019", "2018", "2018-11-01 2019-02-28", ["year_end"]),
    ("February to June 2010", "2011", "2010-02-01 2010-06-30", ["written_year"]),
    (
        "December to January 2011",
        "2012",
        "2011-12-01 2012-01-31",
        ["written_year", "year_end"],
    ),
    ("March 2011 to June 2010", "2010", None, []),
    ("July 20-10, 2021", "2021", None, []),
    ("Feb 30, 2021", "2021", None, []),
    ("13/13/2010", "2010", None, []),
    ("Nov. 8, 2013", "2020", None, []),
    ("for validation", "2020", None, []),
]


def build_raw_rows(cases):
    overrides = []
    for cell, year, *_ in cases:
        native_date = cell if isinstance(cell, date) else None
        date_text = None if native_date else cell
        overrides.append(
            {
                "native_date": native_date,
                "date_range_str": date_text,
                "year_original": year,
            }
        )
    return build.raw_rows(*overrides, first_id=0)


def format_period(row):
    return f"{row[START_DATE]} {row[END]}" if row[START_DATE] or row[END] else None


@pytest.fixture(scope="module")
def proposals(spark):
    raw_df = spark.createDataFrame(
        build_raw_rows([*RECOVERY_CASES, ("July 5, 2021", "2021")])
    )
    return recover_dates(raw_df).orderBy("row_id").collect()


@pytest.mark.parametrize(
    "case", RECOVERY_CASES, ids=lambda case: f"{case[0]}|{case[1]}"
)
def test_proposes_period_for_rejected_date_only_when_plausible(proposals, case):
    row = proposals[RECOVERY_CASES.index(case)]
    assert (row.date_range_str, format_period(row), row.repairs) == (case[0], *case[2:])


def test_returns_only_rejected_dates_and_flags_only_ambiguous_ones(proposals):
    assert len(proposals) == len(RECOVERY_CASES)
    assert [row.date_range_str for row in proposals if row.ambiguous] == [
        "02/01/2010",
        "December 27 - January 3, 2014",
        "November-February 2019",
        "February to June 2010",
        "December to January 2011",
    ]


def test_recovered_start_date_is_not_after_sheet_arrival(spark):
    cells = {"date_range_str": "December 27 - January 3, 2010", "year_original": "2010"}
    overrides = [{**cells, "arrived_at": datetime(year, 2, 1)} for year in (2010, 2011)]
    recovered_df = recover_dates(
        spark.createDataFrame(build.raw_rows(*overrides))
    ).orderBy("row_id")
    assert [(format_period(row), row.ambiguous) for row in recovered_df.collect()] == [
        ("2009-12-27 2010-01-03", True),
        ("2010-12-27 2011-01-03", True),
    ]
