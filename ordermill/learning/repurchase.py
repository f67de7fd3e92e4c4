"""Predict repurchase probability with logistic regression on customer recency, tenure and order frequency."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    datediff,
    exp,
    explode,
    floor,
    isnotnull,
    lit,
    log1p,
    sequence,
    when,
)

from ordermill.analyses.customers import filter_dated_sales
from ordermill.operators.joins import lookup
from ordermill.sources import files
from ordermill.sources.scratch import materialize

FEATURES = (
    "recency_days",
    "tenure_days",
    "order_count",
    "recent_orders",
    "orders_in_year",
)


def _log_features() -> list[Column]:
    return [log1p(name) for name in FEATURES]


def build_customer_snapshots(lines_df: DataFrame, horizon_days: int) -> DataFrame:
    """Compute point-in-time `FEATURES` per customer and cutoff, with a `bought_again` label for the next horizon.

    The cutoff of snapshot 0 is one horizon before the latest sale. Each further cutoff is one horizon earlier, back
    to the start of the history, so all earlier labels are known by the cutoff of snapshot 0. Horizons with no
    sales carry no information about customers and are skipped.
    """
    orders_df = materialize(
        filter_dated_sales(lines_df)
        .select("customer_id", "invoice_no", "invoice_date")
        .distinct()
    )
    last_sale_date = lit(orders_df.agg(F.max("invoice_date")).first()[0]).cast("date")
    label_snapshot = floor(
        datediff(last_sale_date, "invoice_date") / horizon_days
    ).cast("int")
    age = col("age")
    pre_cutoff_age = when(age >= 0, age)
    return materialize(
        orders_df.where(isnotnull("customer_id"))
        .withColumn("snapshot", explode(sequence(lit(0), label_snapshot)))
        .transform(
            lookup,
            orders_df.select(label_snapshot.alias("snapshot")).distinct(),
            ["snapshot"],
            "semi",
        )
        .withColumn(
            "age",
            datediff(last_sale_date, "invoice_date")
            - (col("snapshot") + 1) * horizon_days,
        )
        .where(age >= -horizon_days)
        .groupBy("snapshot", "customer_id")
        .agg(
            F.min(pre_cutoff_age).alias("recency_days"),
            F.max(pre_cutoff_age).alias("tenure_days"),
            count_distinct(when(age >= 0, col("invoice_no"))).alias("order_count"),
            count_if(age.between(0, horizon_days - 1)).alias("recent_orders"),
            count_if(age.between(0, 364)).alias("orders_in_year"),
            bool_or(age < 0).alias("bought_again"),
        )
        .where(isnotnull("recency_days"))
    )


def _has_both_classes(df: DataFrame) -> bool:
    return bool(df.agg(F.min("bought_again") < F.max("bought_again")).first()[0])


@dataclass(frozen=True)
class RepurchaseModel:
    """Logistic regression intercept and weights for the log1p-transformed `FEATURES`."""

    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, snapshots_df: DataFrame) -> Self:
        """Fit on `build_customer_snapshots` output. Fall back to a fixed recency-only model if a class is missing."""
        if not _has_both_classes(snapshots_df):
            return cls(
                3.0, [-1.0 if name == "recency_days" else 0.0 for name in FEATURES]
            )
        train_df = snapshots_df.select(
            array_to_vector(array(*_log_features())).alias("features"),
            col("bought_again").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(train_df)
        return cls(model.intercept, model.coefficients.toArray().tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved by `repurchase_propensity`."""
        metadata = files.read_json_metadata(spark, path, default=None)
        if metadata is None:
            raise FileNotFoundError(f"There is no repurchase model at {path}")
        return cls(**metadata["model"])

    def probability(self) -> Column:
        """Return the predicted repurchase probability as an expression over the `FEATURES` columns."""
        log_odds = self.intercept + sum(
            feature * weight for feature, weight in zip(_log_features(), self.weights)
        )
        return 1 / (1 + exp(-log_odds))


def compute_roc_auc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC of `probability` against `bought_again`, or None if either class is missing."""
    if not _has_both_classes(scored_df):
        return None
    labelled_df = scored_df.select(
        "probability", col("bought_again").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(labelled_df)


def repurchase_propensity(
    lines_df: DataFrame, model_path: str, horizon_days: int = 90
) -> DataFrame:
    """Score all customers as of one horizon before the latest sale, and save the model with its holdout AUC."""
    snapshots_df = build_customer_snapshots(lines_df, horizon_days)
    model = RepurchaseModel.fit(snapshots_df.where(col("snapshot") > 0))
    scored_df = snapshots_df.where(col("snapshot") == 0).select(
        "customer_id",
        "recency_days",
        "order_count",
        "bought_again",
        model.probability().alias("probability"),
    )
    metadata = {
        "features": FEATURES,
        "model": asdict(model),
        "test_auc": compute_roc_auc(scored_df),
    }
    files.write_note(lines_df.sparkSession, model_path, metadata)
    return scored_df
