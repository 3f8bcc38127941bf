"""Threshold-based text quality rules, compiled into a single projection of built-in expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fieldtoll.functions.text import literal, literal_array, matches
from fieldtoll.llm.expressions import (
    all_matches,
    let,
    split_lines,
    text_or_empty,
    drop_last,
)
from fieldtoll.llm.frames import with_struct_fields

# The most frequent function words of each language.
STOP_WORDS = {
    "de": "der die das den dem des ein eine und in im von zu mit auf für ist nicht sich als",
    "en": "the a of and to in is are was be that this it for with as on by at from",
    "es": "el la los las un una de del al y en que es se no por con para su lo",
    "fr": "le la les un une de des du au et en que qui est pas pour dans par sur avec",
}

# Common English insults. A single match is a weak signal; a high density indicates abusive text.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiots imbecile jerk loser
    losers moron morons pathetic scum scumbag stupid trash vile worthless
"""

# Metrics available to rules, as SQL over the counts computed by `evaluate_quality`. A ratio with a
# zero denominator is null and violates no rule.
QUALITY_METRICS = {
    "n_words": "n_words",
    "mean_word_length": "try_divide(word_chars, n_words)",
    "symbol_ratio": "try_divide(n_symbols, n_words)",
    "capital_ratio": "try_divide(n_capitals, word_chars)",
    "stop_word_ratio": "try_divide(n_stop_words, n_words)",
    "insult_ratio": "try_divide(n_insults, n_words)",
    "dup_line_ratio": "try_divide(n_dup_lines, n_lines)",
    "words_per_line": "try_divide(n_words, n_lines)",
    "repeat_word_ratio": "try_divide(n_repeat_words, n_words)",
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on one metric, optionally restricted to documents in `languages`."""

    measure: str
    low: float | None = None
    high: float | None = None
    languages: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.measure not in QUALITY_METRICS:
            raise ValueError(
                f"Unknown measure {self.measure}; choose from {', '.join(QUALITY_METRICS)}."
            )
        if self.low is None and self.high is None:
            raise ValueError(f"The rule for {self.measure} has no bound.")

    def is_broken(self) -> str:
        """Return the SQL predicate that is true when a document violates this rule."""
        bounds = {"<": self.low, ">": self.high}
        out_of_bounds = " OR ".join(
            f"{QUALITY_METRICS[self.measure]} {operator} {float(bound)!r}D"
            for operator, bound in bounds.items()
            if bound is not None
        )
        if not self.languages:
            return out_of_bounds
        return f"array_contains({literal_array(self.languages)}, source.language) AND ({out_of_bounds})"


# Baseline rules for any usable text: it must be long enough to evaluate and not mostly repetition.
MIN_WORDS = 50
BASE_RULES = (
    QualityRule("n_words", low=MIN_WORDS),
    QualityRule("repeat_word_ratio", high=0.5),
)

PROSE_RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", low=3, high=10, languages=tuple(STOP_WORDS)),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("capital_ratio", high=0.3),
    QualityRule("stop_word_ratio", low=0.04, languages=tuple(STOP_WORDS)),
    QualityRule("dup_line_ratio", high=0.4),
    QualityRule("words_per_line", low=3),
)

# Opt-in rule. It only detects abuse that matches the supplied word list.
ABUSE_RULE = QualityRule("insult_ratio", high=0.01)

_REPEAT_WINDOW = 3


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    text_column: str = "text",
    language_column: str | None = "lang",
    stop_words: Mapping[str, str] = STOP_WORDS,
    insults: str = INSULTS,
) -> DataFrame:
    """Add text counts, `broken_rules` (the metrics of violated rules) and a `kept` flag.

    Words are split on ASCII whitespace. The counts are `n_words`, `word_chars`, `n_symbols`,
    `n_capitals`, `n_stop_words` (in any listed language), `n_insults`, `n_lines` (non-blank lines),
    `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words` (words covered by a trigram
    that occurs more than once).

    Each row is evaluated independently on its full text in O(n log n) time, so duplicate rows get
    identical results and no shuffle is needed. Null text is treated as empty, with all counts 0.
    Rows with a null or unlisted language are exempt from language-specific rules. The added columns
    overwrite existing columns of the same name.
    """
    language = f"lower({text_or_empty(language_column)})" if language_column else "''"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(source.text, '[#*$%&|<>]')",
        "n_capitals": f"regexp_count(source.text, {literal(r'\p{Lu}')})",
        "n_stop_words": _count_wordlist_matches(
            " ".join(stop_words.values()).split(), [""]
        ),
        "n_insults": _count_wordlist_matches(insults.split(), ["", ",", ".", "!", "?"]),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words(),
    }
    checks = ", ".join(
        f"if({rule.is_broken()}, '{rule.measure}', NULL)" for rule in rules
    )
    fields = ", ".join(f"'{name}', {name}" for name in [*count_exprs, "broken_rules"])
    result_expr = let(
        f"named_struct({fields}, 'kept', size(broken_rules) = 0)",
        source=f"named_struct('text', {text_or_empty(text_column)}, 'language', {language})",
        words=all_matches("source.text", r"\S+"),
        lines=f"filter({split_lines('source.text')}, line -> {matches('line', r'\S')})",
        **{name: f"bigint({expr})" for name, expr in count_exprs.items()},
        broken_rules=f"filter(CAST(array({checks}) AS array<string>), name -> name IS NOT NULL)",
    )
    return with_struct_fields(documents, result_expr)


def _count_wordlist_matches(wordlist: Iterable[str], suffixes: Sequence[str]) -> str:
    """Build a SQL expression that counts the words matching `wordlist`.

    Enumerating the variants of a few words is cheaper than normalizing every word in the text.
    """
    variants = {
        form + suffix
        for word in wordlist
        for form in (word, word.title())
        for suffix in suffixes
    }
    in_list = ", ".join(map(literal, sorted(variants))) or "NULL"
    return f"size(filter(words, word -> word IN ({in_list})))"


def _count_repeated_words() -> str:
    """Build a SQL expression that counts the words covered by repeated n-grams.

    Candidates are found by sorting integers that pack each n-gram's hash and start index, then
    compared by text to rule out hash collisions.
    """

    def ngram_words(start: str) -> str:
        return ", ".join(
            f"words[{start} + {offset}]" for offset in range(_REPEAT_WINDOW)
        )

    starts = drop_last("words", _REPEAT_WINDOW - 1)
    packed_hashes = f"transform({starts}, (_, i) -> shiftleft(xxhash64({ngram_words('i')}), 32) | i)"
    candidates = _filter_duplicate_keys(packed_hashes, "shiftright({}, 32)")
    candidate_ngrams = (
        f"transform(transform({candidates}, number -> int(number & {2**31 - 1})),"
        f" i -> named_struct('phrase', concat_ws(' ', {ngram_words('i')}), 'start', i))"
    )
    duplicates = _filter_duplicate_keys(candidate_ngrams, "{}.phrase")
    positions = f"transform({duplicates}, hit -> sequence(hit.start, hit.start + {_REPEAT_WINDOW - 1}))"
    return f"size(array_distinct(flatten({positions})))"


def _filter_duplicate_keys(array_expr: str, key_template: str) -> str:
    """Build a SQL expression that keeps the array elements whose key occurs more than once.

    `key_template` must extract an element's leading part, so that equal keys sort together.
    """
    prev_key, key, next_key = map(
        key_template.format, ("get(sorted, at - 1)", "value", "get(sorted, at + 1)")
    )
    duplicates = (
        f"filter(sorted, (value, at) -> {key} = {prev_key} OR {key} = {next_key})"
    )
    return let(duplicates, sorted=f"sort_array({array_expr})")
