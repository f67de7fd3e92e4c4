"""Product recommendations based on popularity and association rules.

A product's score is its buyer count, boosted by the highest-confidence rule whose antecedent the customer has
purchased. The top k is exact without scoring every product: a product with no matching rule can only qualify
if it is among the k most popular products that the customer has not purchased.
"""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
)

from ordermill.analyses.baskets import get_basket_items
from ordermill.analyses.customers import filter_customer_purchases
from ordermill.functions.numbers import null_to_zero, ratio
from ordermill.operators.cooccurrence import find_frequent_items, find_frequent_pairs
from ordermill.operators.joins import lookup, stack
from ordermill.operators.ranking import running_totals, top_k
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import read_stored_table, overwrite_table

# Maximum popularity ranks exploded from one row, so a customer's candidates can be split across tasks.
_RANKS_PER_ROW = 10_000
_TABLES = ("product_popularity", "product_rules")


class Recommender(NamedTuple):
    """A fitted recommender that combines product popularity with association rules.

    Attributes:
        popularity: The `buyers` count and popularity `rank` of each `stock_code`.
        rules: Association rules with antecedent `bought`, consequent `stock_code` and their `confidence`.
    """

    popularity: DataFrame
    rules: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        model_dir: str,
        min_baskets: int = 5,
        min_confidence: float = 0.2,
    ) -> Self:
        """Fit on materialized purchase lines and write both tables to `model_dir`."""
        buyer_counts_df = train_df.groupBy("stock_code").agg(
            count_distinct("customer_id").alias("buyers")
        )
        popularity_df = running_totals(
            buyer_counts_df, [desc("buyers"), "stock_code"], {"rank": lit(1)}
        )

        basket_items_df = get_basket_items(train_df)
        frequent_items_df = find_frequent_items(basket_items_df, min_baskets)
        pairs_df = materialize(
            find_frequent_pairs(basket_items_df, frequent_items_df, min_baskets)
        )
        symmetric_df = pairs_df.union(
            pairs_df.select("partner", "item", "baskets")
        ).withColumnRenamed("partner", "stock_code")
        rules_df = (
            lookup(symmetric_df, frequent_items_df, ["item"])
            .select(
                col("item").alias("bought"),
                "stock_code",
                ratio("baskets", "item_baskets").alias("confidence"),
            )
            .where(col("confidence") >= min_confidence)
        )
        return cls(
            *(
                overwrite_table(df, model_dir, name)
                for df, name in zip((popularity_df, rules_df), _TABLES)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model tables written by `fit`."""
        return cls(*(read_stored_table(spark, model_dir, name) for name in _TABLES))

    def recommend(self, purchased_df: DataFrame, k: int = 10) -> DataFrame:
        """Return the top `k` products that each customer has not purchased.

        `purchased_df` must be materialized and contain distinct (`customer_id`, `stock_code`) pairs.
        """
        rules_df = materialize(
            lookup(
                self.rules,
                self.popularity.select("stock_code", "buyers"),
                ["stock_code"],
            )
        )
        matches_df = lookup(
            purchased_df.withColumnRenamed("stock_code", "bought"), rules_df, ["bought"]
        ).drop("bought")
        candidates_df = (
            stack(
                [
                    matches_df,
                    self._most_popular(purchased_df, k),
                    purchased_df.withColumn("is_owned", lit(True)),
                ]
            )
            .groupBy("customer_id", "stock_code")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("confidence", "buyers", "is_owned")
                )
            )
            .where(isnull("is_owned"))
        )
        scored_df = candidates_df.withColumn(
            "score", col("buyers") * (1 + null_to_zero("confidence"))
        )
        top_k_df = top_k(
            scored_df, [desc("score"), "stock_code"], k, within=["customer_id"]
        )
        return top_k_df.select("customer_id", "place", "stock_code", "score")

    def _most_popular(self, purchased_df: DataFrame, k: int) -> DataFrame:
        """Return enough of the most popular products per customer to include `k` they have not purchased."""
        chunk_starts = sequence(
            lit(1).cast("bigint"), "depth", lit(_RANKS_PER_ROW).cast("bigint")
        )
        ranks = sequence(
            "first_rank", least(col("first_rank") + (_RANKS_PER_ROW - 1), "depth")
        )
        candidate_ranks_df = (
            purchased_df.groupBy("customer_id")
            .agg((count("*") + k).alias("depth"))
            .withColumn("first_rank", explode(chunk_starts))
            .repartition("customer_id", "first_rank")
            .select("customer_id", explode(ranks).alias("rank"))
        )
        return lookup(candidate_ranks_df, self.popularity, ["rank"]).select(
            "customer_id", "stock_code", "buyers"
        )


def product_recommendations(
    lines_df: DataFrame, model_dir: str, k: int = 10, test_days: int = 90
) -> DataFrame:
    """Generate and save recommendations, holding out the last `test_days` and flagging hits as `bought_later`."""
    history_df = materialize(
        filter_customer_purchases(lines_df)
        .select("customer_id", "stock_code", "invoice_no", "invoice_date", "line_type")
        .distinct()
    )
    cutoff = date_sub(
        lit(history_df.agg(F.max("invoice_date")).first()[0]).cast("date"), test_days
    )
    is_train = col("invoice_date") <= cutoff
    join_keys = ["customer_id", "stock_code"]
    purchased_df = materialize(history_df.where(is_train).select(*join_keys).distinct())
    test_df = (
        history_df.where(~is_train)
        .select(*join_keys, lit(True).alias("bought_later"))
        .distinct()
    )
    recommendations_df = (
        Recommender.fit(history_df.where(is_train), model_dir)
        .recommend(purchased_df, k)
        .join(test_df, join_keys, "left")
        .select(
            "customer_id",
            "place",
            "stock_code",
            "score",
            isnotnull("bought_later").alias("bought_later"),
        )
    )
    return overwrite_table(recommendations_df, model_dir, "recommendations")
