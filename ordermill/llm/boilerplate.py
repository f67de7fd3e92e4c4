"""Line deduplication by per-host frequency: lines on too large a fraction of a host's pages are boilerplate.

Only line hashes are counted, with partial aggregation before the shuffle. A host's boilerplate list is small
regardless of page count: at most its mean lines per page divided by `max_share`. The list is therefore joined to
each page and applied as an array filter, which avoids exploding the text into rows and reassembling it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    get,
    isnull,
    lit,
    log2,
    lower,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from ordermill.functions.names import unique_column_name
from ordermill.operators.joins import lookup
from ordermill.sources.scratch import materialize

MAX_PAGE_SHARE = 0.01
MIN_PAGES = 3

_WHITESPACE = " \t\r\x0b\x0c"


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading "www.", or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def _line_hash(line: Column) -> Column:
    """Hash a line after trimming whitespace. Return null for a blank line."""
    trimmed = btrim(line, lit(_WHITESPACE))
    return when(trimmed != "", xxhash64(trimmed))


def find_boilerplate(
    pages: DataFrame,
    host: Column,
    max_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
    text_col: str = "text",
) -> DataFrame:
    """Return each boilerplate line's `host`, `line_hash`, page count (`pages`) and host total (`host_pages`).

    Args:
        max_share: A line is boilerplate if it appears on more than this fraction of its host's pages.
        min_pages: Minimum number of pages it must appear on. Avoids flagging every line of a small site.
    """
    host_texts = pages.select(host.alias("host"), col(text_col).alias("text"))
    hashes = array_distinct(transform(split("text", "\n"), _line_hash))
    lines = host_texts.select("host", explode(hashes).alias("line_hash")).dropna(
        subset="line_hash"
    )
    line_counts = (
        lines.groupBy("host", "line_hash")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    host_counts = (
        host_texts.groupBy("host")
        .agg(count("*").alias("host_pages"))
        .where(col("host_pages") >= min_pages)
    )
    line_stats = lookup(materialize(line_counts), materialize(host_counts), ["host"])
    return line_stats.where(col("pages") / col("host_pages") > max_share)


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Check whether a non-empty, ascending array contains `value` using binary search."""

    def search_step(index: Column, exponent: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    exponents = sequence(ceil(log2(size(sorted_array))).cast("int"), lit(0), lit(-1))
    return get(sorted_array, aggregate(exponents, lit(0), search_step)).eqNullSafe(
        value
    )


def drop_boilerplate(
    pages: DataFrame,
    host: Column,
    max_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
    text_col: str = "text",
    count_col: str = "n_dropped_lines",
) -> DataFrame:
    """Remove the lines that `find_boilerplate` flags for each page's host, and count them in `count_col`.

    Lines are split on line feeds and trimmed for comparison. Blank lines and lines at exactly `max_share` are kept.
    Retained lines preserve their order and bytes, regardless of text length. Null and empty texts are unchanged
    but count as pages, as does each duplicate row. A page containing only boilerplate becomes empty.
    Pages with a null host are treated as one site. An existing `count_col` is overwritten, and all other columns
    pass through. Empty input produces an empty result.
    """
    host_col, hashes_col, content_col = (
        unique_column_name(pages, name)
        for name in ("site", "boilerplate", "content_lines")
    )
    boilerplate = find_boilerplate(pages, host, max_share, min_pages, text_col)
    host_hashes = boilerplate.groupBy(col("host").alias(host_col)).agg(
        sort_array(collect_list("line_hash")).alias(hashes_col)
    )
    joined = lookup(
        pages.withColumn(host_col, host), materialize(host_hashes), [host_col], "left"
    )

    def is_content(line: Column) -> Column:
        return ~exists(
            array(_line_hash(line)),
            lambda line_hash: _sorted_array_contains(line_hash, col(hashes_col)),
        )

    lines = split(text_col, "\n")
    filtered = joined.withColumn(
        content_col,
        when(isnull(hashes_col), lines).otherwise(F.filter(lines, is_content)),
    )
    n_dropped = coalesce(array_size(lines) - array_size(content_col), lit(0)).cast(
        "long"
    )
    cleaned = filtered.withColumns(
        {text_col: array_join(content_col, "\n"), count_col: n_dropped}
    )
    return cleaned.drop(host_col, hashes_col, content_col)
