"""Silver layer: deduplicate order lines, keep the product lines and quarantine the rest with a reject reason.

Rows with the same `DUPLICATE_KEY` are duplicates, using null-safe equality. The survivor of each group is the
first row ordered by source sheet, then description, country and load time.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rand,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from ordermill.functions.keys import surrogate_key
from ordermill.functions.ordering import asc_nulls_last_fields
from ordermill.operators.joins import (
    SAMPLE_FRACTION,
    find_hot_keys_in_sample,
    hot_keys,
    key_hash,
    shuffle_partitions,
)
from ordermill.operators.sieves import split_by_bloom_filter
from ordermill.operators.staging import add_derived_columns, stage_lines
from ordermill.rules import DEFAULT_RULES, EXACT_DUPLICATE, NON_PRODUCT, Rules
from ordermill.sources.schemas import KEPT_LINES, REJECTED_LINES, column_names
from ordermill.sources.scratch import materialize
from ordermill.sources.store import MONTH_COLUMN, month_partition
from ordermill.sources.tables import COMPRESSION_OPTIONS, literal_frame

# `collapse_duplicates`, or any strategy that returns the same rows.
Deduplicator = Callable[[DataFrame], DataFrame]

# The line key excludes the customer, so that one line booked to two customers fails the uniqueness check.
LINE_KEY = ("invoice_no", "stock_code", "invoice_ts", "quantity", "unit_price")
DUPLICATE_KEY = (*LINE_KEY, "customer_id")
# Non-key columns that can differ between duplicates.
DETAIL_COLUMNS = ("source_sheet", "description", "country", "loaded_at")

_TIME_FIRST_KEY = (
    "invoice_ts",
    *(name for name in DUPLICATE_KEY if name != "invoice_ts"),
)
# Lines that were booked together share most of their values, so they compress well when co-located.
_BOOKING_KEY = ("invoice_no", "invoice_ts")
# Columns that usually vary within a booking.
_ITEM_COLUMNS = ("quantity", "unit_price", "stock_code", "description")
# Approximate number of lines that a task can sort without spilling.
_LINES_PER_TASK = 500_000
# String columns that dominate shuffle size. The limits keep the dictionary of frequent values small enough to broadcast.
_DICTIONARY_COLUMNS = ("stock_code", "description")
_MAX_DICTIONARY_ENTRIES = 1 << 18
_DICTIONARY_ENTRY_BYTES = 100


def order_columns_for_shuffle(columns: Iterable[str]) -> list[str]:
    """Order the columns so that booking-level ones are adjacent, which improves shuffle compression."""
    return sorted(
        columns,
        key=lambda name: _ITEM_COLUMNS.index(name) if name in _ITEM_COLUMNS else -1,
    )


def survivor_sort_key() -> Column:
    """Return a struct of the `DETAIL_COLUMNS` that sorts the survivor first among its duplicates."""
    return struct(
        "source_sheet",
        *asc_nulls_last_fields("description"),
        *asc_nulls_last_fields("country"),
        "loaded_at",
    )


def collapse_duplicates(staged: DataFrame) -> DataFrame:
    """Deduplicate to one row per line, with its key, the survivor's detail columns and the number of `copies`.

    This is the cheap option when the discarded duplicates are not needed. Rows are partially aggregated before
    the shuffle, and the detail columns are pruned if a query uses none of them.
    """
    groups = staged.groupBy(*DUPLICATE_KEY).agg(
        F.min(survivor_sort_key()).alias("survivor"), count("*").alias("copies")
    )
    return groups.select(
        *DUPLICATE_KEY, *(f"survivor.{name}" for name in DETAIL_COLUMNS), "copies"
    )


def collapse_by_invoice(staged: DataFrame) -> DataFrame:
    """Deduplicate like `collapse_duplicates`, partitioned by invoice, at the cost of an extra sampling pass.

    Nothing is buffered before the shuffle, the shuffled lines compress well, and downstream totals by invoice,
    customer or day benefit from partial aggregation. Skewed invoices are still partitioned by the full key.
    """
    hot_hashes = list(hot_keys(staged, ["invoice_no"]))
    is_hot = key_hash(["invoice_no"]).isin(hot_hashes)
    deduplicated = collapse_duplicates(
        (staged.where(~is_hot) if hot_hashes else staged).repartition("invoice_no")
    )
    return (
        deduplicated.unionByName(collapse_duplicates(staged.where(is_hot)))
        if hot_hashes
        else deduplicated
    )


def collapse_by_hash(staged: DataFrame) -> DataFrame:
    """Deduplicate like `collapse_duplicates`, shuffling short key hashes and then only the candidate duplicates.

    All other rows keep their partition and ingestion order. This costs three passes over the input.
    """
    hashed = staged.withColumn("_hash", shiftrightunsigned(key_hash(DUPLICATE_KEY), 24))
    duplicate_hashes = hashed.groupBy("_hash").count().where(col("count") > 1)
    candidates, unique = split_by_bloom_filter(hashed, duplicate_hashes, "_hash")
    unique_lines = unique.select(
        *DUPLICATE_KEY, *DETAIL_COLUMNS, lit(1).alias("copies")
    )
    return unique_lines.unionByName(collapse_duplicates(candidates))


def repartition_by_time_range(lines: DataFrame) -> DataFrame:
    """Range-partition lines by time, so that they can be written by month without many small files."""
    return lines.repartitionByRange(*_TIME_FIRST_KEY)


def compute_line_stats(
    staged: DataFrame, *group_cols: str, **metrics: Column
) -> DataFrame:
    """Compute `row_count` and any `metrics` by `group_cols`, plus statistics for `plan_shuffle_layout`, in one pass.

    Months, sampled booking keys and sampled dictionary values are separate grouping sets, in which the other columns
    are null. The output size is therefore the sum of their cardinalities rather than the product.
    """
    fits_dictionary = (
        octet_length(concat(*_DICTIONARY_COLUMNS)) <= _DICTIONARY_ENTRY_BYTES
    )
    stat_keys = {
        MONTH_COLUMN: month_partition("invoice_ts"),
        "sampled_key": key_hash(_BOOKING_KEY),
        "sampled_wording": when(fits_dictionary, struct(*_DICTIONARY_COLUMNS)),
    }
    groupings = [
        {name: col(name) for name in staged.drop(*stat_keys).columns},
        *({n: stat_keys[n]} for n in stat_keys),
    ]
    # Every line counts towards the totals and its month, and a sampled line towards all four grouping sets.
    grouping_ids = when(rand(0) < SAMPLE_FRACTION, lit([0, 1, 2, 3])).otherwise(
        lit([0, 1])
    )
    projections = (
        when(col("subject") == grouping_id, expr).alias(name)
        for grouping_id, grouping in enumerate(groupings)
        for name, expr in grouping.items()
    )
    expanded = staged.withColumn("subject", explode(grouping_ids)).select(
        "subject", *projections
    )
    aggregates = (
        metric.alias(name)
        for name, metric in {"row_count": count("*"), **metrics}.items()
    )
    return materialize(
        expanded.groupBy("subject", *group_cols, *stat_keys).agg(*aggregates),
        **COMPRESSION_OPTIONS,
    )


class ShuffleLayout(NamedTuple):
    """Precomputed statistics used to partition and encode lines for a shuffle.

    Attributes:
        month_rows: The row count of each month.
        swamping: The `key_hash` of each hot booking key, one with too many rows for a single task.
        glossary: A materialized dictionary of each frequent `wording` (stock code and description) and its `entry` ID.
    """

    month_rows: dict[int, int]
    swamping: list[int]
    glossary: DataFrame | None = None

    def deal(self, lines: DataFrame) -> DataFrame:
        """Repartition lines evenly, with each month in a contiguous partition range and each booking in one `slot`."""
        sizes = self.month_rows.values()
        n_partitions = max(
            shuffle_partitions(lines.sparkSession), sum(sizes) // _LINES_PER_TASK
        )
        ranges = zip(self.month_rows, accumulate(sizes, initial=0), sizes)
        months = broadcast(
            literal_frame(
                lines.sparkSession,
                ranges,
                f"{MONTH_COLUMN} int, earlier bigint, own bigint",
            )
        )
        position = col("earlier") + pmod(key_hash(_BOOKING_KEY), "own")
        partition_id = coalesce(
            floor(position * n_partitions / max(sum(sizes), 1)), lit(0)
        ).cast("int")
        joined = lines.join(
            months, month_partition("invoice_ts") == col(MONTH_COLUMN), "left"
        )
        return joined.select(
            *lines.columns, partition_id.alias("slot")
        ).repartitionById(n_partitions, "slot")

    def deal_abbreviated(self, lines: DataFrame) -> DataFrame:
        """Repartition like `deal`, dictionary-encoding the values found in `glossary` to reduce shuffle size."""
        if self.glossary is None:
            return self.deal(lines)
        dictionary = broadcast(self.glossary)
        joined = lines.join(
            dictionary,
            [col(name) == col("wording")[name] for name in _DICTIONARY_COLUMNS],
            "left",
        )
        fallback_cols = {
            name: when(isnull("entry"), col(name)) for name in _DICTIONARY_COLUMNS
        }
        shuffled = self.deal(joined.withColumns(fallback_cols).drop("wording"))
        decoded_cols = {
            name: coalesce(name, col("wording")[name]) for name in _DICTIONARY_COLUMNS
        }
        return (
            shuffled.join(dictionary, "entry", "left")
            .withColumns(decoded_cols)
            .drop("entry", "wording")
        )


def _build_dictionary(stats: DataFrame) -> DataFrame:
    counts = stats.select(
        col("sampled_wording").alias("wording"), col("row_count").alias("uses")
    ).dropna()
    frequent = counts.orderBy(desc("uses")).limit(_MAX_DICTIONARY_ENTRIES)
    return materialize(
        frequent.select("wording", monotonically_increasing_id().alias("entry")),
        **COMPRESSION_OPTIONS,
    )


def plan_shuffle_layout(stats: DataFrame) -> ShuffleLayout:
    """Plan the shuffle for a month-partitioned write from `compute_line_stats` output. It never affects results."""
    months = (
        stats.groupBy(MONTH_COLUMN)
        .agg(F.sum("row_count"), count("sampled_wording"))
        .collect()
    )
    hot_hashes = list(
        find_hot_keys_in_sample(stats.select("sampled_key", "row_count").dropna())
    )
    dictionary = (
        _build_dictionary(stats) if any(n_values for _, _, n_values in months) else None
    )
    return ShuffleLayout(
        dict(sorted((month, n) for month, n, _ in months if month is not None)),
        hot_hashes,
        dictionary,
    )


def _mark_survivors(df: DataFrame, *extra_keys: str) -> DataFrame:
    window = Window.partitionBy(*_TIME_FIRST_KEY, *extra_keys).orderBy(
        *map(asc_nulls_last, DETAIL_COLUMNS)
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "is_survivor": col("is_survivor") & (row_number().over(window) == 1),
            "copies": F.sum("copies").over(unbounded_window),
        }
    )


def _mark_survivors_two_phase(df: DataFrame) -> DataFrame:
    """Mark survivors within each input partition first, so that only a key's local survivors go to a single task."""
    local_ranked = _mark_survivors(df.withColumn("heat", spark_partition_id()), "heat")
    regrouped = local_ranked.withColumn("heat", when(~col("is_survivor"), col("heat")))
    return _mark_survivors(regrouped, "heat").drop("heat")


def rank_duplicates(
    staged: DataFrame, weight: Column | None = None, layout: ShuffleLayout | None = None
) -> DataFrame:
    """Return every staged row's key and detail columns, with `is_survivor` and, on survivors, the group's `copies`.

    Most lines need one shuffle. A skewed line or booking, with too many rows for a single task, needs two.

    Args:
        staged: Staged lines.
        weight: The number of copies that each row represents. Defaults to one.
        layout: Makes the shuffle cluster rows by month, for a result that will be written to storage.
    """
    df = staged.select(
        *DUPLICATE_KEY,
        *DETAIL_COLUMNS,
        (lit(1) if weight is None else weight).alias("copies"),
        lit(True).alias("is_survivor"),
    )
    df = df.select(*order_columns_for_shuffle(df.columns))
    hot_hashes = layout.swamping if layout else list(hot_keys(df, DUPLICATE_KEY))
    is_hot = key_hash(_BOOKING_KEY if layout else DUPLICATE_KEY).isin(hot_hashes)
    non_skewed = df.where(~is_hot) if hot_hashes else df
    if layout:
        ranked = _mark_survivors(layout.deal_abbreviated(non_skewed), "slot").drop(
            "slot"
        )
    else:
        ranked = _mark_survivors(non_skewed)
    return (
        ranked.unionByName(_mark_survivors_two_phase(df.where(is_hot)))
        if hot_hashes
        else ranked
    )


def assign_customer_keys(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `is_guest` and `customer_key`. Guests make up a fifth of sales, so they share a key and are not dropped."""
    customer_key = coalesce(col("customer_id").cast("string"), lit(rules.guest_member))
    return lines.withColumns(
        {"customer_key": customer_key, "is_guest": isnull("customer_id")}
    )


def with_key_derived_columns(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add every column of a clean line that can be derived from its `DUPLICATE_KEY`."""
    derived = {
        "order_line_key": surrogate_key(*LINE_KEY),
        "invoice_date": to_date("invoice_ts"),
    }
    return assign_customer_keys(add_derived_columns(lines, rules), rules).withColumns(
        derived
    )


def _with_silver_columns(lines: DataFrame, rules: Rules) -> DataFrame:
    return with_key_derived_columns(lines, rules).withColumn(
        "was_duplicated", col("copies") > 1
    )


def classify_lines(ranked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the columns of both silver tables to the ranked rows. `reject_reason` is null for rows that are kept.

    The duplicate reason takes precedence, so three identical fee rows give two duplicates and one non-product.
    """
    reason = when(~col("is_survivor"), EXACT_DUPLICATE).when(
        col("is_non_product"), NON_PRODUCT
    )
    return _with_silver_columns(ranked, rules).withColumn("reject_reason", reason)


def conform_lines(survivors: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Conform surviving product lines to `KEPT_LINES`. Cancellations, zero prices and missing values are retained."""
    products = _with_silver_columns(survivors, rules).where(~col("is_non_product"))
    return products.select(
        *(name for name in column_names(KEPT_LINES) if name in products.columns)
    )


def quarantine_lines(ranked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the rejected rows, each with its `reject_reason`."""
    return (
        classify_lines(ranked, rules)
        .where(isnotnull("reject_reason"))
        .select(*column_names(REJECTED_LINES))
    )


def _deduplicate_product_lines(
    bronze: DataFrame, rules: Rules, deduplicate: Deduplicator
) -> DataFrame:
    return deduplicate(stage_lines(bronze, rules).where(~col("is_non_product")))


def clean_lines(
    bronze: DataFrame, rules: Rules = DEFAULT_RULES, by_invoice: bool = False
) -> DataFrame:
    """Return deduplicated product lines from bronze, for a query that reads them once; see `collapse_by_invoice`."""
    deduplicate = collapse_by_invoice if by_invoice else collapse_duplicates
    return conform_lines(_deduplicate_product_lines(bronze, rules, deduplicate), rules)


def clean_lines_by_month(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the `clean_lines`, reusing the deduplication shuffle to cluster them for a month-partitioned write."""
    products = stage_lines(bronze, rules).where(~col("is_non_product"))
    ranked = rank_duplicates(
        products, layout=plan_shuffle_layout(compute_line_stats(products))
    )
    return conform_lines(ranked.where("is_survivor"), rules)


def clean_lines_with_duplicates(
    bronze: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the clean lines without deduplication, with only the columns that are equal across duplicates.

    This needs no shuffle, and suits duplicate-insensitive aggregates such as distinct counts and min/max dates.
    """
    lines = stage_lines(bronze, rules).select(*DUPLICATE_KEY, lit(1).alias("copies"))
    return conform_lines(lines, rules).drop("was_duplicated")


def materialize_clean_lines(
    bronze: DataFrame,
    rules: Rules = DEFAULT_RULES,
    details: Sequence[str] = DETAIL_COLUMNS,
    deduplicate: Deduplicator = collapse_duplicates,
) -> DataFrame:
    """Return the clean lines, deduplicated once and materialized for reuse, with only the requested `details`."""
    survivors = _deduplicate_product_lines(bronze, rules, deduplicate).select(
        *DUPLICATE_KEY, *details, "copies"
    )
    return conform_lines(materialize(survivors, **COMPRESSION_OPTIONS), rules)
