"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) hashes every word k-gram and keeps the
minimum of every w consecutive hashes as a fingerprint. Two texts that share k + w - 1 consecutive
words must share a fingerprint, although only about 2 / (w + 1) of the hashes are kept. Fingerprint
matches only serve as seeds: the surrounding words are then compared, so the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, sort_array, struct

from fieldtoll.core.columns import quoted
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import materialize
from fieldtoll.llm.expressions import (
    all_matches,
    ascii_lower,
    let,
    text_or_empty,
    drop_last,
)
from fieldtoll.llm.frames import (
    document_key,
    inner_join_findings,
    temp_column_name,
    with_findings,
)

# Matches a word in lowercased text: anything but ASCII punctuation, control characters and spaces.
WORD = r"[a-z0-9\P{ASCII}]+"


@dataclass(frozen=True)
class Winnowing:
    """A fingerprinting scheme that detects every shared span of at least `span` words."""

    span: int

    @property
    def gram(self) -> int:
        return self.span // 2 + 1

    @property
    def width(self) -> int:
        return self.span - self.gram + 1

    def minima(self, word_hashes: str) -> str:
        """Build SQL for the minimum k-gram hash in each sliding window of `span` words."""
        return _sliding_reduce(
            _sliding_reduce(word_hashes, self.gram, "xxhash64"), self.width, "least"
        )

    def fingerprints(self, word_hashes: str) -> str:
        """Build SQL for `minima`, nulling repeats covered by an equal one under `width` words back."""
        is_redundant = (
            f"low = get(lows, i - 1) AND NOT low <=> get(lows, i - {self.width})"
        )
        deduplicated = f"transform(lows, (low, i) -> if({is_redundant}, NULL, low))"
        return let(deduplicated, lows=self.minima(word_hashes))


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores ASCII case and punctuation. These columns are added or replaced:

    - `hit_spans`: the spans covered by matching windows, as word index ranges `[start, stop)`;
    - `item_ids`: the sorted, distinct ids of the matching items;
    - `n_words` and `n_hit`: the number of words in the document and in its hit spans;
    - `contaminated`: whether there are hits and they cover at least `min_hit_percent` of the words.

    Texts are searched in full. Null text has no words, and an item with no words has no windows.
    Items with a null id still match but are omitted from `item_ids`. Duplicate rows get identical
    results.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    join_key = document_key(id_column, text_column)
    texts_df = documents_df.select(join_key, col(quoted(text_column)).alias("text"))
    windows_df = materialize(
        _build_item_windows(
            benchmark_df, item_id_column, item_text_column, window_words
        )
    )
    lengths = [row.length for row in windows_df.select("length").distinct().collect()]
    schemes = {
        length: _choose_winnowing_scheme(length, window_words)
        for length in lengths or [window_words]
    }
    seeds_df = _find_seeds(
        texts_df, _fingerprint_windows(windows_df, schemes), set(schemes.values())
    )
    candidates_df = _extend_seeds(inner_join_findings(texts_df, seeds_df))
    hits_df = candidates_df.join(
        prepare_lookup_side(windows_df.select("phrase", "item_id")), "phrase"
    )
    item_ids_type = (
        f"array<{benchmark_df.schema[item_id_column].dataType.simpleString()}>"
    )
    word_count_column = temp_column_name()
    return with_findings(
        documents_df.withColumn(word_count_column, expr(_count_words(text_column))),
        join_key,
        _summarize_hits(hits_df),
        lambda findings: {
            "hit_spans": f"coalesce({findings}.hit_spans, array())",
            "item_ids": f"coalesce({findings}.item_ids, CAST(array() AS {item_ids_type}))",
            "n_words": f"bigint({word_count_column})",
            "n_hit": f"coalesce({findings}.n_hit, 0)",
            "contaminated": f"(100 * {findings}.n_hit >= {min_hit_percent}L * {findings}.n_words) IS TRUE",
        },
    ).drop(word_count_column)


def _choose_winnowing_scheme(length: int, window_words: int) -> Winnowing:
    """Choose denser fingerprints for short items, rounding to powers of two to limit scheme count."""
    return Winnowing(
        length if length == window_words else 1 << (length.bit_length() - 1)
    )


def _words(column: str) -> str:
    return all_matches(ascii_lower(text_or_empty(column)), WORD)


def _count_words(column: str) -> str:
    return f"size({all_matches(text_or_empty(column), '(?i)' + WORD)})"


def _hash_words(words: str) -> str:
    return f"transform({words}, word -> xxhash64(word))"


def _phrase(start: str, length: str) -> str:
    return f"concat_ws(' ', transform(sequence({start}, {start} + {length} - 1), n -> words[n]))"


def _sliding_reduce(values: str, window_size: int, reduce_func: str) -> str:
    """Build SQL that applies `reduce_func` over a sliding window, doubling its size on each pass."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        zip_args = f"{drop_last('run', step)}, slice(run, {step + 1}, size(run))"
        values = let(f"zip_with({zip_args}, (a, b) -> {reduce_func}(a, b))", run=values)
        current_size += step
    return values


def _build_item_windows(
    benchmark_df: DataFrame, id_column: str, text_column: str, window_words: int
) -> DataFrame:
    window = f"named_struct('phrase', {_phrase('start', 'length')}, 'length', length)"
    windows = let(
        f"if(length = 0, NULL, transform(sequence(0, size(words) - length), start -> {window}))",
        words=_words(text_column),
        length=f"least(size(words), {window_words})",
    )
    return benchmark_df.selectExpr(
        f"{quoted(id_column)} AS item_id", f"inline({windows})"
    )


def _fingerprint_windows(
    windows_df: DataFrame, schemes: dict[int, Winnowing]
) -> DataFrame:
    """Fingerprint only the first span of each window, since any copy shares that fingerprint."""
    hashes = _hash_words("split(phrase, ' ')")
    cases = " ".join(
        f"WHEN {length} THEN named_struct('fingerprint', {scheme.minima(hashes)}[0],"
        f" 'length', length, 'width', {scheme.width})"
        for length, scheme in schemes.items()
    )
    return windows_df.selectExpr(f"inline(array(CASE length {cases} END))").distinct()


def _find_seeds(
    texts_df: DataFrame, fingerprints_df: DataFrame, schemes: set[Winnowing]
) -> DataFrame:
    """Collect the positions of benchmark fingerprint matches for each document that has any."""
    scheme_exprs = ", ".join(scheme.fingerprints("hashes") for scheme in schemes)
    fingerprint_arrays = let(
        f"array({scheme_exprs})", hashes=_hash_words(_words("text"))
    )
    return (
        texts_df.selectExpr(
            "document", f"explode_outer({fingerprint_arrays}) AS fingerprints"
        )
        .selectExpr(
            "document", "posexplode_outer(fingerprints) AS (start, fingerprint)"
        )
        .join(prepare_lookup_side(fingerprints_df), "fingerprint")
        .groupBy("document")
        .agg(collect_set(struct("start", "length", "width")).alias("seeds"))
    )


def _extend_seeds(seeded_df: DataFrame) -> DataFrame:
    """Expand each document's seeds into candidate windows and their phrases."""
    starts = "sequence(seed.start, seed.start + seed.width - 1)"
    position = "named_struct('start', start, 'length', seed.length)"
    candidate = (
        f"named_struct('phrase', {_phrase('place.start', 'place.length')}, 'start', place.start,"
        " 'stop', place.start + place.length, 'n_words', size(words))"
    )
    candidates = let(
        f"transform(inside, place -> {candidate})",
        words=_words("text"),
        places=f"flatten(transform(seeds, seed -> transform({starts}, start -> {position})))",
        inside="filter(places, place -> place.start + place.length <= size(words))",
    )
    return seeded_df.selectExpr("document", f"inline({candidates})")


def _summarize_hits(hits_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans.

    Starts and stops are sorted independently. A span ends where the next start exceeds a stop.
    """
    grouped_df = hits_df.groupBy("document", "n_words").agg(
        collect_set(struct("start", "stop")).alias("windows"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    spans = let(
        "zip_with(opening, closing, (start, stop) -> named_struct('start', start, 'stop', stop))",
        starts="sort_array(windows.start)",
        stops="sort_array(windows.stop)",
        opening="filter(starts, (start, i) -> (start <= get(stops, i - 1)) IS NOT TRUE)",
        closing="filter(stops, (stop, i) -> (get(starts, i + 1) <= stop) IS NOT TRUE)",
    )
    n_hit = "aggregate(hit_spans, 0L, (total, span) -> total + span.stop - span.start)"
    merged_df = grouped_df.withColumn("hit_spans", expr(spans)).drop("windows")
    return merged_df.withColumn("n_hit", expr(n_hit))
