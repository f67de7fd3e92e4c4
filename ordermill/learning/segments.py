"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from ordermill.sources import files

FEATURES = ("recency_days", "order_count", "gross_sales")


def _log_features() -> list[Column]:
    """Log-transform the features, which are heavily skewed by a few wholesalers."""
    return [log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURES]


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (feature - mean) * scale
        for feature, mean, scale in zip(_log_features(), means, scales)
    ]


@dataclass(frozen=True)
class SegmentModel:
    """The mean and scale factor of each log-transformed feature, and the cluster centres in standardised space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, customers_df: DataFrame, num_segments: int = 5, seed: int = 0) -> Self:
        """Fit k-means on all rows of `customer_value`."""
        stddevs = (
            when(F.min(feature) < F.max(feature), stddev_pop(feature))
            for feature in _log_features()
        )
        stats = customers_df.agg(
            array(*map(avg, _log_features())), array(*stddevs)
        ).first()
        means = [mean or 0.0 for mean in stats[0]]
        scales = [1 / stddev if stddev else 0.0 for stddev in stats[1]]
        features_df = customers_df.select(
            array(*_standardise_features(means, scales)).alias("point")
        )
        # KMeans fails unless initialisation finds k distinct centres. Each initialisation step adds at least one.
        k = features_df.distinct().limit(num_segments).count()
        if k < 2:
            return cls(means, scales, [[0.0] * len(FEATURES)])
        kmeans = KMeans(k=k, initSteps=k, seed=seed, maxIter=100, tol=0.005)
        model = kmeans.fit(
            features_df.select(array_to_vector("point").alias("features"))
        )
        return cls(
            means, scales, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        params = files.read_json_metadata(spark, path, default=None)
        if params is None:
            raise FileNotFoundError(f"There is no segment model at {path}")
        return cls(**params)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a JSON file."""
        files.write_note(spark, path, asdict(self))

    def assign(self, customers_df: DataFrame) -> DataFrame:
        """Add a `segment` column identifying the nearest cluster centre. Also works for unseen customers."""
        features = _standardise_features(self.means, self.scales)
        squared_distances = (
            struct(
                sum((value - coord) ** 2 for value, coord in zip(features, centre)),
                lit(index).alias("segment"),
            )
            for index, centre in enumerate(self.centres)
        )
        return customers_df.withColumn(
            "segment", array_min(array(*squared_distances))["segment"]
        )
