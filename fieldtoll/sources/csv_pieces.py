"""Split large CSV files at record boundaries so that tasks can process one file in parallel.

A line break ends a record only outside quotes, and the quote state depends on all preceding text.
Each block of lines is therefore evaluated for both starting states, and a running window over the
results determines the actual state of each block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, expr, last, lit, max_by, when

from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.functions.csv_text import has_balanced_quotes
from fieldtoll.functions.measures import to_aliased_columns
from fieldtoll.sources.contents import read_file_lines

LINES_PER_BLOCK = 4096


def split_csv_chunks(files: DataFrame) -> DataFrame:
    """Split inbox files into `text` chunks of complete records, numbered from 0 in `piece`.

    `is_utf8` indicates whether a chunk is valid UTF-8. A file with an unclosed quote is still
    split, which leaves an unclosed quote in at least one of its chunks.
    """
    lines = read_file_lines(files).withColumn(
        "block", expr(f"struct(offset, position DIV {LINES_PER_BLOCK} AS stretch)")
    )
    blocks = materialize(_concat_parts(lines, "block", order="position"))
    numbered = blocks.join(
        prepare_lookup_side(_assign_chunk_numbers(blocks)), ["file_id", "block"]
    )
    return _concat_parts(numbered, "piece", order="block")


def _concat_parts(parts: DataFrame, whole: str, order: str) -> DataFrame:
    text_sql = f"array_join(sort_array(collect_list(struct({order}, text))).text, '')"
    status_aggs = to_aliased_columns(
        is_utf8="every(is_utf8)", read_error="max(read_error)"
    )
    return parts.groupBy("file_id", whole).agg(
        *to_aliased_columns(text=text_sql), *status_aggs
    )


def _assign_chunk_numbers(blocks: DataFrame) -> DataFrame:
    """Assign each block a `piece`, starting a new chunk unless the block begins inside quotes.

    A block either preserves the quote state, toggles it, or resets it to a fixed value. Its end
    state is therefore the value of the latest reset, inverted once for each toggle since.
    """
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = col("opens")
    quote_stays_open = col("stays_open")
    toggle_count = count_if(opens_quote & ~quote_stays_open).over(running_window)
    last_reset = coalesce(last("fixed", ignorenulls=True).over(running_window), lit(0))
    is_chunk_end = ~col("ends_inside") | col("never_closes")
    quote_transitions = to_aliased_columns(
        opens=f"NOT {has_balanced_quotes('text')}",
        stays_open="NOT " + has_balanced_quotes("concat('\"', text)"),
    )
    return (
        blocks.select("file_id", "block", *quote_transitions)
        .withColumn(
            "fixed",
            when(
                opens_quote == quote_stays_open, opens_quote.cast("int") - toggle_count
            ),
        )
        .withColumn("ends_inside", (last_reset + toggle_count) % 2 == 1)
        .withColumn("never_closes", max_by("ends_inside", "block").over(file_window))
        .select(
            "file_id",
            "block",
            count_if(is_chunk_end).over(preceding_window).alias("piece"),
        )
    )
