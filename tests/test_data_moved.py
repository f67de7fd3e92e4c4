"""Tests for per-line shuffle volume and storage size, using synthetic orders."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    input_file_name,
    spark_partition_id,
    substring,
)
from ordermill.functions.keys import pack_key, surrogate_key
from ordermill.operators.cleaning import (
    DETAIL_COLUMNS,
    DUPLICATE_KEY,
    ShuffleLayout,
    collapse_by_hash,
    collapse_duplicates,
    clean_lines,
    plan_shuffle_layout,
    rank_duplicates,
    compute_line_stats,
)
from ordermill.operators.cooccurrence import find_frequent_items, find_frequent_pairs
from ordermill.operators.staging import stage_lines
from ordermill.operators.star import (
    build_country_dim,
    build_product_dim,
    aggregate_product_activity,
)
from ordermill.operators.summaries import list_product_invoices
from ordermill.plans.warehouse import (
    Warehouse,
    check_silver,
    compute_load_stats,
    rebuild_gold_tables,
    store_silver,
)
from ordermill.queries import inputs, insights, reports
from ordermill.semantic import LiveSalesModel, Measure, Sum, query_star, rollup
from ordermill.semantic.attributes import attribute_column
from ordermill.session import with_settings
from ordermill.sources.schemas import FACT, KEPT_LINES
from ordermill.sources.scratch import materialize
from ordermill.sources.store import Table, TableStore
from ordermill.sources.tables import literal_frame
from ordermill.streaming.market_sales import DailyMarketSales
from tests.comparison import assert_same_rows
from tests.metrics import memory_of, shuffles_of
from tests.samples import HOME_COUNTRY, bronze, make_line, write_tables

LINE_COUNT = 12_000
ORDER_LINES = [
    make_line(
        f"7{n // 200:05}", f"2000{n % 4}", quantity=n + 1, customer=100 + n // 4000
    )
    for n in range(LINE_COUNT)
]


@pytest.fixture(scope="module")
def orders_dir(tmp_path_factory):
    incoming_lines = [
        make_line("800001", sheet="p2", load=1),
        make_line("800002", sheet="p3", load=2),
    ]
    return write_tables(
        tmp_path_factory.mktemp("orders"),
        bronze_lines=ORDER_LINES,
        incoming_lines=incoming_lines,
    )


@pytest.fixture(scope="module")
def built(spark, orders_dir, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("built"))
    store_silver(warehouse, inputs.bronze(spark, orders_dir))
    rebuild_gold_tables(warehouse)
    return warehouse


def test_tables_use_zstd_compression(built):
    files = Path(built.root).rglob("invoice_month=*/part-*")
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"ZSTD"}


def test_pack_key_halves_key_size_without_collisions(spark):
    keys = [
        "6a" * 16,
        "6A" * 16,
        "j" * 16,
        "j" * 16 + " ",
        "j" * 15,
        "j" * 15 + " ",
        "z" * 32,
        "6a",
        "j",
        "",
        None,
    ]
    packed_df = literal_frame(spark, [(key,) for key in keys], "text string").select(
        F.hex(pack_key(col("text")))
    )
    values = [value for (value,) in packed_df.collect()]
    assert (
        len(set(values)) == len(keys) and values[0] == "6A" * 16 and values[-1] is None
    )


def test_check_silver_does_not_shuffle_line_keys(spark, orders_dir, built):
    with shuffles_of(spark) as shuffle_metrics:
        assert not check_silver(built, inputs.bronze(spark, orders_dir)).failed
    assert shuffle_metrics["bytes"] < 16 * LINE_COUNT


def test_list_product_invoices_does_not_shuffle(spark, built):
    with shuffles_of(spark) as shuffle_metrics:
        product_invoices = list_product_invoices(built.read(KEPT_LINES)).collect()
    assert {(row.invoice_no, row.stock_code) for row in product_invoices} == {
        line[:2] for line in ORDER_LINES
    }
    assert shuffle_metrics["rows"] == 0


def test_shuffle_layout_colocates_invoice_lines_in_bounded_partitions(
    spark, orders_dir
):
    partitioned_df = ShuffleLayout({202001: 10_000_000}, []).deal(
        inputs.read_staged_lines(spark, orders_dir)
    )
    assert partitioned_df.select("invoice_no", "slot").distinct().count() == len(
        {line[0] for line in ORDER_LINES}
    )
    assert partitioned_df.rdd.getNumPartitions() == 20


def test_rank_duplicates_spreads_skewed_invoice_across_partitions(
    spark, orders_dir, as_if_large
):
    staged_df = inputs.read_staged_lines(spark, orders_dir).withColumn(
        "invoice_no", substring("invoice_no", 1, 1)
    )
    ranked_df = rank_duplicates(
        staged_df, layout=plan_shuffle_layout(compute_line_stats(staged_df))
    ).where("is_survivor")
    partition_sizes = [
        size for _, size in ranked_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == LINE_COUNT and max(partition_sizes) < LINE_COUNT / 2


def test_dedup_by_invoice_matches_default_and_splits_only_skewed_invoice(
    spark, as_if_large
):
    skewed_lines = [
        make_line(None, quantity=n % 3000, sheet=f"p{n // 3000}") for n in range(6000)
    ]
    bronze_df = bronze(spark, ORDER_LINES + ORDER_LINES[:50] + skewed_lines)
    by_invoice_df = clean_lines(bronze_df, by_invoice=True)
    assert_same_rows(by_invoice_df, clean_lines(bronze_df))
    partition_counts_df = (
        by_invoice_df.select("invoice_no", spark_partition_id())
        .distinct()
        .groupBy("invoice_no")
        .count()
    )
    assert [
        invoice for invoice, count in partition_counts_df.collect() if count > 1
    ] == [None]


def test_pair_counting_does_not_shuffle_item_strings_per_pair(spark):
    basket_count, basket_size = 100, 100
    products_df = spark.range(basket_count * basket_size).selectExpr(
        f"id div {basket_size} as basket", "pmod(xxhash64(id), 1000) as product"
    )
    basket_items_df = materialize(
        products_df.select("basket", surrogate_key("product").alias("item")).distinct()
    )
    with shuffles_of(spark) as shuffle_metrics:
        assert find_frequent_pairs(
            basket_items_df, find_frequent_items(basket_items_df, 7), 7
        ).collect()
    assert shuffle_metrics["bytes"] < 100 * basket_count * basket_size


def test_fact_built_from_bronze_keeps_each_invoice_in_one_file(
    spark, orders_dir, as_if_large
):
    fact_df = inputs.model(spark, orders_dir).table(FACT)
    assert fact_df.select("invoice_no", input_file_name()).distinct().count() == len(
        {line[0] for line in ORDER_LINES}
    )


def test_product_totals_add_little_shuffle_overhead_to_invoice_count(spark):
    lines = [
        make_line(f"7{n:05}", quantity=n * n % 997, price=n * n % 9973 / 100)
        for n in range(LINE_COUNT)
    ]
    clean_df = materialize(clean_lines(bronze(spark, lines)))
    with shuffles_of(spark) as baseline_metrics:
        clean_df.groupBy("stock_code").agg(count_distinct("invoice_no")).collect()
    with shuffles_of(spark) as shuffle_metrics:
        assert [
            product.invoice_count
            for product in aggregate_product_activity(clean_df).collect()
        ] == [LINE_COUNT]
    assert shuffle_metrics["bytes"] < 1.1 * baseline_metrics["bytes"]


def test_running_distinct_count_shuffles_values_once(spark):
    model = LiveSalesModel(
        bronze(spark, [make_line(f"7{n:05}") for n in range(LINE_COUNT)])
    ).for_several_queries()
    with shuffles_of(spark) as shuffle_metrics:
        months = query_star(
            model, ["orders"], ["dim_date.month_start"], time_calc="qtd"
        ).collect()
    assert [month.orders for month in months if month.orders] == [LINE_COUNT] * 3
    assert shuffle_metrics["rows"] < 1.5 * LINE_COUNT


def test_micro_batch_shuffles_history_only_for_affected_invoices(
    spark, orders_dir, tmp_path, as_if_large
):
    job = DailyMarketSales(spark, str(tmp_path))
    job.store_batch(job.prepare(inputs.bronze(spark, orders_dir)), 0)
    resent_line = make_line(
        "700000", "20000", customer=100, country="Spain", sheet="p0", load=1
    )
    with shuffles_of(spark) as shuffle_metrics:
        job.store_batch(job.prepare(bronze(spark, [resent_line, ORDER_LINES[1]])), 1)
    assert {row.country: row.line_count for row in job.result().collect()} == {
        HOME_COUNTRY: LINE_COUNT - 1,
        "Spain": 1,
    }
    assert shuffle_metrics["rows"] < LINE_COUNT / 10


def test_basket_aggregation_reuses_dedup_shuffle(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = [make_line(f"7{n // 10:05}", f"2000{n % 10}") for n in range(LINE_COUNT)]
    with shuffles_of(spark) as shuffle_metrics:
        pairs = insights.product_pair_affinity(
            spark, write_tables(tmp_path, bronze_lines=lines)
        ).collect()
    assert [pair.pair_baskets for pair in pairs] == [LINE_COUNT // 10] * 45
    assert shuffle_metrics["rows"] < 3 * LINE_COUNT


def test_distinct_counts_shuffle_small_groups_once_and_stay_exact_under_skew(
    spark, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    descriptions = [
        "COMMON" if code % 4 == 0 else f"NAME {code // 2}" for code in range(400)
    ]
    lines = [
        make_line(
            f"7{n // 2:05}", f"2{n % 400:04}", descriptions[n % 400], customer=n // 2
        )
        for n in range(LINE_COUNT)
    ]
    model = LiveSalesModel(bronze(spark, lines)).for_several_queries()
    group_by = ["dim_product.description"]
    report_df = query_star(model, by=group_by)
    with shuffles_of(spark) as shuffle_metrics:
        counts = {
            row.description: (row.orders, row.customers, row.products_sold)
            for row in report_df.collect()
        }
    assert counts["COMMON"] == (3000, 3000, 100) and counts["NAME 1"] == (30, 30, 2)
    assert shuffle_metrics["rows"] < 1.5 * LINE_COUNT
    rollup_df = query_star(model, by=group_by, levels=rollup("description"))
    assert_same_rows(
        report_df, rollup_df.where("level_name != 'total'").drop("level_name")
    )


def test_sums_and_distinct_counts_reuse_large_dimension_join_shuffle(
    spark, orders_dir, as_if_large
):
    report_df = reports.measures_by_customer_market(spark, orders_dir)
    with shuffles_of(spark) as shuffle_metrics:
        (market,) = report_df.collect()
    assert (
        market.customer_country,
        market.orders,
        market.customers,
        market.products_sold,
    ) == (HOME_COUNTRY, 60, 3, 4)
    assert market.units_sold == LINE_COUNT * (LINE_COUNT + 1) // 2
    assert shuffle_metrics["rows"] < 1.1 * LINE_COUNT


def test_dedup_by_hash_matches_default_with_low_shuffle_volume(
    spark, awkward_dir, orders_dir
):
    edge_case_df = inputs.read_staged_lines(spark, awkward_dir)
    assert_same_rows(collapse_by_hash(edge_case_df), collapse_duplicates(edge_case_df))
    with shuffles_of(spark) as shuffle_metrics:
        assert (
            len(collapse_by_hash(inputs.read_staged_lines(spark, orders_dir)).collect())
            == LINE_COUNT
        )
    assert shuffle_metrics["bytes"] < 10 * LINE_COUNT


def test_product_totals_and_descriptions_share_one_shuffle(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    lines = [make_line(f"7{n // 200:05}", f"2{n % 200:04}") for n in range(LINE_COUNT)]
    clean_df = materialize(
        clean_lines(bronze(spark, lines)).repartitionByRange(60, "invoice_no")
    )
    with shuffles_of(spark) as shuffle_metrics:
        products = build_product_dim(clean_df).collect()
    assert [
        (row.description, row.invoice_count, row.units_sold) for row in products
    ] == [("blue mug", 60, 60)] * 200
    assert shuffle_metrics["rows"] < 1.3 * LINE_COUNT


def test_rank_duplicates_shuffles_fewer_bytes_than_dedup_key_column_order(
    spark, tmp_path
):
    randrange, lines = Random(0).randrange, []
    for invoice_index in range(LINE_COUNT // 10):
        timestamp = datetime(2020, 1, 1) + timedelta(minutes=randrange(40_000))
        customer = randrange(10**6)
        country = f"market {customer % 40}"
        for code in (randrange(10**4) for _ in range(10)):
            description = "hand-painted stoneware mug with a lid"[: 10 + code % 27]
            lines.append(
                make_line(
                    f"7{invoice_index:05}",
                    f"2{code:04}",
                    description,
                    randrange(50),
                    timestamp,
                    code / 100,
                    customer,
                    country,
                )
            )
    staged_df = inputs.read_staged_lines(
        spark, write_tables(tmp_path, bronze_lines=lines)
    )
    layout = plan_shuffle_layout(compute_line_stats(staged_df))
    with shuffles_of(spark) as baseline_metrics:
        layout.deal(
            staged_df.selectExpr(
                *DUPLICATE_KEY, *DETAIL_COLUMNS, "1 as copies", "true as is_survivor"
            )
        ).collect()
    with shuffles_of(spark) as shuffle_metrics:
        assert len(rank_duplicates(staged_df, layout=layout).collect()) == LINE_COUNT
    assert shuffle_metrics["bytes"] < 0.95 * baseline_metrics["bytes"]


def test_country_dim_shuffles_invoices_once(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    clean_df = materialize(
        clean_lines(
            bronze(
                spark,
                [make_line(f"7{n:05}", customer=n % 100) for n in range(LINE_COUNT)],
            )
        )
    )
    with shuffles_of(spark) as shuffle_metrics:
        (country,) = build_country_dim(clean_df).collect()
    assert (country.invoice_count, country.customer_count, country.gross_sales) == (
        LINE_COUNT,
        100,
        2.5 * LINE_COUNT,
    )
    assert shuffle_metrics["rows"] < 1.1 * LINE_COUNT


def test_customer_join_shuffle_excludes_line_amounts(spark, as_if_large):
    randrange = Random(0).randrange
    lines = [
        make_line(
            f"7{n // 20:05}",
            f"2{randrange(50):04}",
            quantity=randrange(10**4),
            price=randrange(10**5) / 100,
            customer=n // 200,
        )
        for n in range(LINE_COUNT)
    ]
    model = LiveSalesModel(bronze(spark, lines)).for_several_queries()
    group_by = ["dim_customer.country", "dim_country.country"]
    report_df = query_star(model, by=group_by)
    joined_df = model.sampled_lines(group_by, None, is_reread=True).lines
    with shuffles_of(spark) as baseline_metrics:
        (net_sales,) = joined_df.agg(F.sum("line_amount")).first()
    with shuffles_of(spark) as shuffle_metrics:
        (market,) = report_df.collect()
    assert (
        market.net_sales,
        market.orders,
        market.customers,
        market.products_sold,
    ) == (net_sales, 600, 60, 50)
    assert shuffle_metrics["bytes"] < 0.75 * baseline_metrics["bytes"]


def test_pre_join_aggregation_preserves_sum_values_and_types(
    spark, awkward_dir, as_if_large
):
    model = inputs.model(spark, awkward_dir)
    group_by = {"home": "dim_customer.country", "market": "dim_country.country"}
    report_df = query_star(
        model, ["net_sales", Measure("prices", (Sum("unit_price"),))], group_by
    )
    grouped = model.lines(group_by.values()).groupBy(
        *(col(attribute_column(group_by[name])).alias(name) for name in group_by)
    )
    expected_df = grouped.agg(
        F.sum("line_amount").alias("net_sales"), F.sum("unit_price").alias("prices")
    )
    assert report_df.dtypes == expected_df.dtypes
    assert_same_rows(report_df, expected_df)


def test_descriptions_are_materialized_only_when_product_dim_is_needed(
    spark, orders_dir
):
    model = inputs.model(spark, orders_dir)
    assert "description" not in model.lines(["dim_customer.country"]).columns
    assert query_star(model, ["orders"], ["dim_product.description"]).collect() == [
        ("blue mug", 60)
    ]


def test_invoice_counts_stay_exact_under_skew_without_extra_partial_aggregates(
    spark, configure, as_if_large
):
    configure({"spark.sql.shuffle.partitions": "32"})
    lines = [make_line(f"7{n // 200:05}", f"2{n % 200:04}") for n in range(LINE_COUNT)]
    skewed_lines = [
        make_line(f"8{n // 2:05}", "30000", quantity=n) for n in range(4000)
    ]
    clean_df = materialize(
        clean_lines(
            bronze(spark, [*lines, *skewed_lines, make_line(None, "40000")])
        ).coalesce(1)
    )
    with shuffles_of(spark) as shuffle_metrics:
        counts = {
            row.stock_code: row.invoice_count
            for row in aggregate_product_activity(clean_df).collect()
        }
    assert counts == {f"2{n:04}": 60 for n in range(200)} | {"30000": 2000, "40000": 0}
    assert shuffle_metrics["rows"] < 1.15 * (LINE_COUNT + 2000)


def test_rank_duplicates_dictionary_encodes_common_descriptions_losslessly(
    spark, tmp_path
):
    rng = Random(0)
    descriptions = [rng.randbytes(40).hex() for _ in range(1000)]
    products = [
        (f"2{code:04}", descriptions[code])
        for code in rng.choices(range(1000), k=200_000)
    ]
    products += [
        ("20000", None),
        (None, descriptions[0]),
        ("20000", descriptions[0].upper()),
        ("20000", descriptions[0] * 50),
    ] * 2
    lines = [
        make_line(f"7{n // 20:05}", *product) for n, product in enumerate(products)
    ]
    staged_df = inputs.read_staged_lines(
        spark, write_tables(tmp_path, bronze_lines=lines)
    )
    layout = plan_shuffle_layout(compute_line_stats(staged_df))
    with shuffles_of(spark) as shuffle_metrics:
        ranked_df = materialize(rank_duplicates(staged_df, layout=layout))
    assert (
        ranked_df.count() == len(lines)
        and ranked_df.exceptAll(rank_duplicates(staged_df)).isEmpty()
    )
    assert shuffle_metrics["bytes"] < 40 * len(lines)


def test_fact_is_partitioned_by_month_without_buffering_rows(spark, tmp_path):
    timestamps = [None, *(f"2020-{month:02}-15 10:00" for month in range(1, 13))]
    bronze_df = bronze(
        spark, [make_line("700001", time=timestamp) for timestamp in timestamps]
    )
    warehouse = Warehouse(spark, tmp_path)
    store_silver(warehouse, bronze_df)
    with memory_of(spark) as memory_peaks:
        rebuild_gold_tables(warehouse, [FACT])
    assert max(memory_peaks) == 0
    fact_df = warehouse.read(FACT, keep_month=True).select("invoice_month", "date_key")
    assert_same_rows(
        fact_df,
        [(0, None), *((month, month * 100 + 15) for month in range(202001, 202013))],
    )


def test_with_settings_inherits_config_without_mutating_original_session(
    spark, configure
):
    inherited_config = {
        "spark.sql.files.maxPartitionBytes": "3m",
        "fs.example.region": "north",
    }
    override_key = "spark.sql.ansi.enabled"
    configure(inherited_config | {override_key: "true"})
    new_session = with_settings(spark, {override_key: "false"})
    assert inherited_config.items() <= new_session.conf.getAll.items()
    assert (spark.conf.get(override_key), new_session.conf.get(override_key)) == (
        "true",
        "false",
    )


def test_high_cardinality_product_keys_are_dictionary_encoded(spark, tmp_path):
    lines_df = spark.range(360_000, numPartitions=1).selectExpr(
        "id div 2 % 60000 as stock_code"
    )
    store = TableStore(spark, tmp_path, {"sales": Table("sales", "product_key string")})
    store.replace(
        {"sales": lines_df.select(surrogate_key("stock_code").alias("product_key"))}
    )
    assert (
        store.read("sales").groupBy("product_key").count().where("count = 6").count()
        == 60_000
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("part-*")) < 6 * 360_000


def test_load_stats_count_each_file_once_across_months_and_sampled_lines(spark):
    lines = [
        make_line(
            f"7{n:05}", time=f"2020-{n % 12 + 1:02}-15 10:00", sheet=f"p{n // 12}"
        )
        for n in range(LINE_COUNT)
    ]
    bronze_df = materialize(
        bronze(spark, lines).withColumn("source_file", col("source_sheet"))
    )
    with shuffles_of(spark) as shuffle_metrics:
        loads = compute_load_stats(bronze_df).collect()
    assert [(load.row_count, load.line_amount) for load in loads] == [(12, 30)] * (
        LINE_COUNT // 12
    )
    assert shuffle_metrics["rows"] < 1.5 * len(loads)
    layout = plan_shuffle_layout(
        compute_line_stats(stage_lines(bronze_df), "source_sheet")
    )
    assert list(layout.month_rows.items()) == [
        (month, LINE_COUNT // 12) for month in range(202001, 202013)
    ]
