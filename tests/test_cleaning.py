"""Tests for staging, deduplicating and quarantining order lines."""

import random
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import count, desc, spark_partition_id

from ordermill import Rules
from ordermill.operators.cleaning import (
    conform_lines,
    clean_lines,
    plan_shuffle_layout,
    quarantine_lines,
    rank_duplicates,
    compute_line_stats,
)
from ordermill.operators.staging import stage_lines
from ordermill.sources.schemas import KEPT_LINES, REJECTED_LINES
from ordermill.sources.tables import scan_table
from tests.comparison import assert_same_rows
from tests.samples import bronze, make_line


def collect_staged_values(spark, lines, *columns, **options):
    rows = stage_lines(bronze(spark, lines), **options).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def test_quantities_round_half_even_before_classification(spark):
    lines = [
        make_line(quantity=quantity)
        for quantity in (0.5, 1.5, 2.5, -0.5, -0.6, float("nan"))
    ]
    expected = [
        (0, "sale"),
        (2, "sale"),
        (2, "sale"),
        (0, "sale"),
        (-1, "adjustment"),
        (None, "sale"),
    ]
    assert collect_staged_values(spark, lines, "quantity", "line_type") == expected


def test_prices_round_half_up_from_shortest_repr(spark):
    rng = random.Random(0)
    prices = [float(f"{rng.randint(-(10**8), 10**8)}5e-5") for _ in range(2000)]
    expected = [
        Decimal(repr(price)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for price in prices
    ]
    assert (
        collect_staged_values(
            spark, [make_line(price=price) for price in prices], "unit_price"
        )
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "too_large", [{"quantity": 3e9}, {"price": 1e14}, {"price": float("inf")}]
)
def test_numeric_overflow_fails_job(spark, configure, ansi, too_large):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        stage_lines(bronze(spark, [make_line(**too_large)])).collect()


def test_timestamps_are_independent_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/London"})
    dst_gap_ts = datetime(2020, 3, 29, 1, 30)
    dst_overlap_ts = datetime(2020, 10, 25, 0, 30)
    row = (
        *make_line(time=dst_gap_ts)[:9],
        dst_overlap_ts.replace(tzinfo=UTC),
        "file",
        "hash",
    )
    assert collect_staged_values(spark, [row], "invoice_ts", "loaded_at") == [
        (dst_gap_ts, dst_overlap_ts)
    ]


def test_custom_rules_change_cancellation_and_product_classification(spark):
    rules = Rules(cancellation_prefix="RET", product_code_pattern="^SKU")
    lines = [make_line("RET1", "SKU1"), make_line("C1", "20001")]
    expected = [("cancellation", False), ("sale", True)]
    assert (
        collect_staged_values(spark, lines, "line_type", "is_non_product", rules=rules)
        == expected
    )


def test_duplicate_reject_reason_takes_precedence_over_non_product(small_shop):
    rejected_df = small_shop.read(REJECTED_LINES).select(
        "stock_code", "source_sheet", "reject_reason"
    )
    assert_same_rows(
        rejected_df,
        [
            ("20001", "p2", "exact_duplicate"),
            ("SHIP", "p1", "non_product_stock_code"),
            ("SHIP", "p2", "exact_duplicate"),
        ],
    )
    assert_same_rows(
        small_shop.read(KEPT_LINES).groupBy("was_duplicated").count(),
        [(True, 1), (False, 8)],
    )


def test_valid_plus_quarantined_rows_equal_staged_rows_regardless_of_order(
    spark, awkward_dir
):
    bronze_df = scan_table(spark, awkward_dir, "bronze_lines")
    ranked_df = rank_duplicates(
        stage_lines(bronze_df.repartition(7).sortWithinPartitions(desc("source_sheet")))
    )
    valid_df = conform_lines(ranked_df.where("is_survivor"))
    rejected_df = quarantine_lines(ranked_df).drop("reject_reason")
    assert_same_rows(valid_df, clean_lines(bronze_df))
    assert_same_rows(
        valid_df.select(rejected_df.columns).union(rejected_df),
        stage_lines(bronze_df).select(rejected_df.columns),
    )


@pytest.mark.parametrize("by_month", [False, True])
def test_skewed_key_is_ranked_across_multiple_tasks(
    spark, as_if_large, configure, by_month
):
    configure({"spark.sql.shuffle.partitions": "16"})
    skewed_df = spark.range(0, 24_000, numPartitions=24).selectExpr(
        "if(id % 4 = 0, string(id), 'stuck till') as invoice_no",
        "'20001' as stock_code",
        "timestamp_ntz'2020-01-01' as invoice_ts",
        "1 as quantity",
        "cast(2.5 as decimal(18,4)) as unit_price",
        "cast(null as bigint) as customer_id",
        "if(id = 17001, 'a', 'b') as source_sheet",
        "string(id) as description",
        "'France' as country",
        "timestamp_ntz'2020-02-01' as loaded_at",
    )
    ranked_df = rank_duplicates(
        skewed_df,
        layout=plan_shuffle_layout(compute_line_stats(skewed_df)) if by_month else None,
    )
    survivors = ranked_df.where("is_survivor").select("description", "copies").collect()
    assert len(survivors) == 6001
    assert [tuple(row) for row in survivors if row.copies > 1] == [("17001", 18_000)]
    partition_counts = (
        ranked_df.groupBy(spark_partition_id())
        .agg(count("copies").alias("rows"))
        .collect()
    )
    assert sum(partition.rows for partition in partition_counts) == 24_000
    assert max(partition.rows for partition in partition_counts) < 6000
