"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns, regardless of their names. Every stage processes texts of any length without
truncation, treats duplicate rows identically, preserves nulls in other columns, and returns no rows for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ordermill.functions.names import unique_column_name
from ordermill.llm.boilerplate import drop_boilerplate
from ordermill.llm.jaccard_join import drop_near_duplicates
from ordermill.llm.packing import pack_documents, sequence_pieces
from ordermill.llm.quality_rules import drop_low_quality, learn_quality_rules
from ordermill.llm.queries import BYTE_TOKENIZER, read_training_labels
from ordermill.llm.stages import run_stages
from ordermill.llm.tokenizing import tokenizer_path
from ordermill.llm.toxicity import drop_toxic, train_toxicity_model
from ordermill.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5. Null and empty texts are kept."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule or a rule learned from the labels. Null and empty texts are dropped."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_training_labels(spark, sf_dir))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across documents from the same source and update `n_chars`.

    Null sources are treated as a single source. No documents are dropped.
    """
    count_col = unique_column_name(docs, "n_dropped_lines")
    cleaned = drop_boilerplate(docs, host=col("source"), count_col=count_col).drop(
        count_col
    )
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles.

    Keeps the lowest ID in each cluster. Texts without words are always kept.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return one row per segment with its token IDs.

    A null text produces only the end-of-sequence token.
    """
    return sequence_pieces(pack_documents(docs, tokenizer_path(BYTE_TOKENIZER)))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("line_dedup", remove_boilerplate),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the `documents` table. Each stage's output is written to Parquet and read by the next stage.

    If `output_dir` is set, all outputs are persisted there and an interrupted run can be resumed; see `run_stages`.
    """
    *_, final_path = run_stages(spark, STAGES, sf_dir, output_dir).values()
    return spark.read.parquet(final_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus. Run it again to resume."
    )
    parser.add_argument(
        "source", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    for name, path in run_stages(spark, STAGES, args.source, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
