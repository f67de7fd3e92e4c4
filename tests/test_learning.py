"""Tests that compare models with simple baselines on holdout data and check for data leakage."""

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from ordermill.learning.forecast import ForecastModel, market_sales_forecast
from ordermill.learning.recommendations import Recommender, product_recommendations
from ordermill.learning.repurchase import (
    RepurchaseModel,
    build_customer_snapshots,
    repurchase_propensity,
)
from ordermill.learning.segments import SegmentModel
from ordermill.operators.cleaning import materialize_clean_lines
from ordermill.queries import insights
from ordermill.queries.catalog import load_reference_sql
from ordermill.sources.tables import literal_frame, scan_table
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    SAMPLE_LINES,
    bronze,
    generate_purchase_history,
    make_line,
    write_tables,
)


@pytest.fixture(scope="module", params=["typical", "habitual"])
def data_dir(request, typical_dir, tmp_path_factory):
    if request.param == "typical":
        return typical_dir
    return write_tables(
        tmp_path_factory.mktemp("habitual"), bronze_lines=generate_purchase_history()
    )


@pytest.fixture(scope="module")
def kept(spark, data_dir):
    return materialize_clean_lines(scan_table(spark, data_dir, "bronze_lines"))


@pytest.fixture(scope="module")
def sales(kept):
    dated_sales_df = kept.where("line_type = 'sale' and invoice_date is not null")
    return dated_sales_df.select(
        "customer_id",
        "invoice_no",
        "stock_code",
        "country",
        "invoice_date",
        "line_amount",
    ).collect()


def drop_days_between(kept, cutoff, last_day):
    return kept.where(
        (col("invoice_date") <= cutoff) | (col("invoice_date") == last_day)
    )


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, data_dir, tmp_path
):
    segments_df = insights.customer_segments(spark, data_dir, str(tmp_path))
    rows = segments_df.collect()
    rfm_rows = run_sql(load_reference_sql("customer_rfm_scores"), data_dir)
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in rfm_rows])

    features = np.log1p(
        np.maximum(np.array([row[1:4] for row in rows], dtype=float), 0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), segments].sum()
        <= (features**2).sum() / 2
    )

    loaded_model = SegmentModel.load(spark, f"{tmp_path}/segment_model.json")
    assert_same_rows(loaded_model.assign(segments_df.drop("segment")), rows)


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_repurchase_auc_is_comparable_to_recency_baseline_without_leakage(
    kept, sales, tmp_path
):
    last_day = max(sale.invoice_date for sale in sales)
    cutoff = last_day - timedelta(days=90)
    history_by_customer = defaultdict(list)
    for sale in sales:
        if sale.customer_id is not None and sale.invoice_date <= cutoff:
            history_by_customer[sale.customer_id].append(sale)
    holdout_customers = {
        sale.customer_id for sale in sales if sale.invoice_date > cutoff
    }

    rows = repurchase_propensity(kept, f"{tmp_path}/model.json").collect()
    assert {row.customer_id for row in rows} == set(history_by_customer)
    for row in rows:
        history = history_by_customer[row.customer_id]
        assert (
            row.recency_days
            == (cutoff - max(sale.invoice_date for sale in history)).days
        )
        assert row.order_count == len({sale.invoice_no for sale in history} - {None})
        assert (
            row.bought_again == (row.customer_id in holdout_customers)
            and 0 <= row.probability <= 1
        )

    labels = [row.bought_again for row in rows]
    auc = area_under_curve([row.probability for row in rows], labels)
    assert auc >= area_under_curve([-row.recency_days for row in rows], labels) - 0.02
    assert json.loads((tmp_path / "model.json").read_text())[
        "test_auc"
    ] == pytest.approx(auc)

    leakage_check_df = repurchase_propensity(
        drop_days_between(kept, cutoff, last_day), f"{tmp_path}/blind.json"
    )
    expected = {row.customer_id: row.probability for row in rows}
    assert {
        row.customer_id: row.probability for row in leakage_check_df.collect()
    } == pytest.approx(expected)


def test_forecast_is_comparable_to_seasonal_naive_baseline_without_leakage(
    kept, sales, tmp_path
):
    daily_sales = defaultdict(int)
    for sale in sales:
        if sale.country is not None:
            daily_sales[sale.country, sale.invoice_date] += sale.line_amount or 0
    last_day = max(day for _, day in daily_sales)
    cutoff = last_day - timedelta(days=28)
    markets = {country for country, day in daily_sales if day <= cutoff}

    rows = market_sales_forecast(kept, str(tmp_path)).collect()
    assert sorted(row[:2] for row in rows) == [
        (country, cutoff + timedelta(days=day_offset))
        for country in sorted(markets)
        for day_offset in range(1, 29)
    ]
    for row in rows:
        same_weekday = cutoff - timedelta(days=(cutoff - row.date_day).days % 7)
        assert (row.actual_sales, row.naive_sales) == (
            daily_sales[row[:2]],
            daily_sales[row.country, same_weekday],
        )
        assert 0 <= row.forecast_sales < math.inf
    total_abs_error = sum(
        abs(row.forecast_sales - float(row.actual_sales)) for row in rows
    )
    assert total_abs_error <= 1.1 * float(
        sum(abs(row.naive_sales - row.actual_sales) for row in rows)
    )

    leakage_check_df = market_sales_forecast(
        drop_days_between(kept, cutoff, last_day), str(tmp_path)
    )
    assert_same_rows(
        leakage_check_df.drop("actual_sales"), [(*row[:2], *row[3:]) for row in rows]
    )


def test_recommendations_are_top_unpurchased_products_and_comparable_to_popularity_baseline(
    spark, kept, sales, tmp_path
):
    purchases = [sale for sale in sales if sale.customer_id is not None]
    last_day = max(sale.invoice_date for sale in purchases)
    cutoff = last_day - timedelta(days=90)
    products_by_customer = defaultdict(set)
    customers_by_product = defaultdict(set)
    for sale in purchases:
        if sale.invoice_date <= cutoff:
            products_by_customer[sale.customer_id].add(sale.stock_code)
            customers_by_product[sale.stock_code].add(sale.customer_id)
    holdout_purchases = {
        (sale.customer_id, sale.stock_code)
        for sale in purchases
        if sale.invoice_date > cutoff
    }

    rows = product_recommendations(kept, str(tmp_path)).collect()
    rules = (
        spark.read.parquet(f"{tmp_path}/product_rules.parquet")
        .orderBy("confidence")
        .collect()
    )

    def recommend_top_ten(customer, rules):
        max_confidence = {
            code: confidence
            for antecedent, code, confidence in rules
            if antecedent in products_by_customer[customer]
        }
        scores = {
            code: len(customers_by_product[code]) * (1.0 + max_confidence.get(code, 0))
            for code in customers_by_product.keys() - products_by_customer[customer]
        }
        ranking = enumerate(
            sorted(scores, key=lambda code: (-scores[code], code))[:10], start=1
        )
        return [
            (customer, rank, code, scores[code], (customer, code) in holdout_purchases)
            for rank, code in ranking
        ]

    assert_same_rows(
        rows,
        [
            row
            for customer in products_by_customer
            for row in recommend_top_ten(customer, rules)
        ],
    )
    baseline_hits = sum(
        row[4]
        for customer in products_by_customer
        for row in recommend_top_ten(customer, [])
    )
    assert sum(row.bought_later for row in rows) >= 0.9 * baseline_hits

    leakage_check_df = product_recommendations(
        drop_days_between(kept, cutoff, last_day), str(tmp_path)
    )
    assert_same_rows(leakage_check_df.drop("bought_later"), [row[:4] for row in rows])


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (insights.customer_segments, 2),
        (insights.repurchase_propensity, 2),
        (insights.market_sales_forecast, 28),
        (insights.product_recommendations, 2),
    ],
)
def test_models_handle_minimal_or_empty_training_data(spark, tmp_path, query, rows):
    lines = [
        make_line(None, "20001", time="2020-01-01 10:00", price=-4, customer=1),
        make_line("2", "20002", time="2020-01-01 10:00", quantity=None, customer=2),
        make_line("3", "20002", time="2020-06-01 10:00", customer=1),
        make_line("4", "20003", time=None, customer=3, country=None),
    ]
    result = query(spark, write_tables(tmp_path / "few", bronze_lines=lines)).collect()
    assert len(result) == rows and not any(None in tuple(row) for row in result)
    assert query(
        spark, write_tables(tmp_path / "none", bronze_lines=lines[3:])
    ).isEmpty()


def test_reloaded_forecast_model_uses_seasonality_from_five_years_ago(spark, tmp_path):
    daily_sales = [
        ("France", day_offset, 700 if 0 < day_offset + 5 * 364 <= 40 else 100)
        for day_offset in range(-6 * 364 + 100, 1)
    ]
    ForecastModel.fit(
        literal_frame(spark, daily_sales, "country string, ahead int, sales int"),
        str(tmp_path),
        28,
        28,
        182,
    )
    forecast_df = ForecastModel.load(spark, str(tmp_path)).forecast(28)
    assert forecast_df.where("ahead = 20").first().forecast_sales == pytest.approx(
        100 * (5 + 7) / 6
    )


def test_customer_snapshots_cover_every_horizon_with_sales(spark):
    timestamps = [
        datetime(2020, 1, 1) - timedelta(days=90 * horizon)
        for horizon in (*range(9), 50, 51)
    ]
    clean_df = materialize_clean_lines(
        bronze(spark, [make_line(time=timestamp) for timestamp in timestamps])
    )
    assert sorted(
        row.snapshot for row in build_customer_snapshots(clean_df, 90).collect()
    ) == [*range(9), 50]


def test_repurchase_and_recommendation_models_round_trip_through_storage(
    spark, tmp_path
):
    clean_df = materialize_clean_lines(bronze(spark, SAMPLE_LINES))
    model_path = str(tmp_path / "model.json")
    scored_df = repurchase_propensity(clean_df, model_path).select(
        "customer_id", "probability"
    )
    latest_snapshot_df = build_customer_snapshots(clean_df, 90).where("snapshot = 0")
    assert_same_rows(
        latest_snapshot_df.select(
            "customer_id", RepurchaseModel.load(spark, model_path).probability()
        ),
        scored_df,
    )
    for fitted_df, loaded_df in zip(
        Recommender.fit(clean_df, str(tmp_path)), Recommender.load(spark, str(tmp_path))
    ):
        assert_same_rows(loaded_df, fitted_df)
