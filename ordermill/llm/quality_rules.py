"""Quality filtering with two base rules and a learned decision list over text statistics.

Statistics and rules are row-level built-in Spark expressions, so filtering is a single scan with no shuffle or
Python UDFs. Only the statistics of a bounded labelled sample are collected to the driver, to learn the rules.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from ordermill.functions.names import unique_column_name
from ordermill.llm.decision_list import DecisionList, learn_decision_list
from ordermill.llm.training import MAX_TRAINING_ROWS, sample_labelled_rows

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Features for rule learning: ratio name -> (numerator, denominator).
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside an array function, Spark would recompute it per element."""
    return transform(array(value), func)[0]


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Trigrams are sorted so that duplicates are adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(0))
    trigrams = transform(
        F.slice(words, 1, n_trigrams),
        lambda word, i: struct(
            concat_ws(" ", word, words[i + 1], words[i + 2]).alias("words"),
            i.alias("at"),
        ),
    )

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            before = get(sorted_trigrams, index - 1)["words"]
            after = get(sorted_trigrams, index + 1)["words"]
            return (trigram["words"] == before) | (trigram["words"] == after)

        return F.filter(sorted_trigrams, is_duplicate)["at"]

    starts = _evaluate_once(sort_array(trigrams), find_duplicate_starts)
    return size(
        array_distinct(flatten(transform(starts, lambda i: array(i, i + 1, i + 2))))
    )


def text_counts(text: Column) -> Column:
    """Return a struct of `BASE_COUNTS`, `n_lines` and `n_capitals` for the full text. All are 0 for null text."""
    text = coalesce(text, lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            nonblank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _with_counts(docs: DataFrame, counts_col: str, text_col: str) -> DataFrame:
    """Add the counts struct via `explode`, since Spark would inline a plain expression into every filter using it."""
    return docs.withColumn(counts_col, explode(array(text_counts(col(text_col)))))


def _compute_ratios(counts: Column) -> Column:
    ratios = {
        name: counts[num] / greatest(counts[denom], lit(1))
        for name, (num, denom) in _RATIOS.items()
    }
    return struct(*(ratio.alias(name) for name, ratio in ratios.items()))


def _fails_base_rules(
    counts: Column, min_words: int, max_repeat_percent: int
) -> Column:
    n_words = counts["n_words"]
    return (n_words < min_words) | (
        100 * counts["n_repeat_words"] > max_repeat_percent * n_words
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DecisionList:
    """Learn rules to reject documents that are labelled 0 but pass the base rules.

    Uses at most `max_rows` labelled documents. Returns an empty decision list unless both classes are present.
    """
    counts = col("counts")
    sample = _with_counts(
        sample_labelled_rows(docs, labels, label_col, text_col, id_col, max_rows),
        "counts",
        "value",
    )
    base_passed = sample.where(
        ~_fails_base_rules(counts, min_words, max_repeat_percent)
    )
    examples = sorted(
        base_passed.select(
            xxhash64("id"), "label", _compute_ratios(counts).alias("ratios")
        ).collect()
    )
    statistics = {
        name: np.array([example.ratios[name] for example in examples])
        for name in _RATIOS
    }
    return learn_decision_list(
        statistics, np.array([example.label == 0 for example in examples], bool)
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    text_col: str = "text",
) -> DataFrame:
    """Add the `BASE_COUNTS`, `base_failed`, `failed_rule` (the first matching learned rule) and `kept` columns.

    Words are delimited by ASCII whitespace. A document fails the base rules if it has fewer than `min_words`
    words (null and empty texts have none), or if strictly more than `max_repeat_percent` of its words are covered
    by repeated trigrams. Texts are never truncated, and duplicate rows get the same result. Existing columns with
    the output names are replaced, and all others pass through, including nulls.
    Empty input produces an empty result.
    """
    counts_col = unique_column_name(docs, "counts")
    verdict_cols = _verdict_columns(counts_col, rules, min_words, max_repeat_percent)
    return (
        _with_counts(docs, counts_col, text_col)
        .withColumns(verdict_cols)
        .drop(counts_col)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `apply_quality_rules` marks as `kept`, preserving the input schema."""
    counts_col = unique_column_name(docs, "counts")
    passes_rules = _verdict_columns(counts_col, rules, min_words, max_repeat_percent)[
        "kept"
    ]
    return _with_counts(docs, counts_col, text_col).where(passes_rules).drop(counts_col)


def _verdict_columns(
    counts_col: str, rules: DecisionList, min_words: int, max_repeat_percent: int
) -> dict[str, Column]:
    counts = col(counts_col)
    base_failed = _fails_base_rules(counts, min_words, max_repeat_percent)
    failed_rule = rules.first_match(_compute_ratios(counts))
    verdict_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & failed_rule.isNull(),
        "failed_rule": failed_rule,
    }
    return {name: counts[name] for name in BASE_COUNTS} | verdict_cols
