"""Predefined corpus jobs. Each takes a SparkSession and the directory holding `documents`, `labels` and `pages`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from ordermill.llm import bpe, quality_ranker, warc
from ordermill.llm.boilerplate import drop_boilerplate
from ordermill.llm.exact_dedup import lower_ascii, mark_exact_duplicates
from ordermill.llm.jaccard_join import link_near_duplicates
from ordermill.llm.packing import pack_documents, sequence_pieces
from ordermill.llm.quality_rules import apply_quality_rules, learn_quality_rules
from ordermill.llm.token_store import read_token_store, write_token_store
from ordermill.llm.tokenizing import tokenizer_path
from ordermill.llm.toxicity import score_toxicity, train_toxicity_model
from ordermill.llm.training import is_held_out
from ordermill.sources.scratch import materialize, create_scratch_folder
from ordermill.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% holdout set."""
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return one row per piece, with a checksum of its token ids."""
    sequences = pack_documents(
        _read_texts(spark, data_dir), tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    pieces = sequence_pieces(sequences).withColumn("ids_crc32", crc32("token_ids"))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a ranker trained on the quality labels. A score of 0.3 or more passes."""
    labels = read_training_labels(spark, data_dir)
    features_df = materialize(
        quality_ranker.with_features(_read_texts(spark, data_dir)).drop("text")
    )
    weights = quality_ranker.fit_ranker(
        features_df, quality_ranker.preferences_from_labels(features_df, labels)
    )
    ranked = quality_ranker.with_strength(features_df, weights)
    scored = quality_ranker.classify(
        ranked, quality_ranker.calibrated_threshold(ranked, labels), pass_score=0.3
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "strength"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back and summarize them."""
    archive_dir = f"{output_dir or create_scratch_folder(spark)}/archives"
    warc.write_warc(
        warc.chunk_pages(read_corpus_table(spark, data_dir, "pages")), archive_dir
    )
    return warc.describe_pages(warc.read_warc(spark, archive_dir))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as directly addressable codes, then read them back and return a checksum per document."""
    store_dir = f"{output_dir or create_scratch_folder(spark)}/tokens"
    write_token_store(
        _read_texts(spark, data_dir),
        store_dir,
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=1,
    )
    return (
        read_token_store(spark, store_dir)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with compression dictionaries trained on the toxicity labels."""
    docs = _read_texts(spark, data_dir)
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and a decision list learned from the quality labels."""
    docs = _read_texts(spark, data_dir)
    return apply_quality_rules(
        docs, learn_quality_rules(docs, read_training_labels(spark, data_dir))
    ).drop("text")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return link_near_duplicates(_read_texts(spark, data_dir), n=3, threshold=0.9)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate texts, ignoring ASCII case, and mark the largest id in each group as `kept`."""
    lowercased = _read_texts(spark, data_dir).withColumn(
        "text", lower_ascii(coalesce("text", lit("")))
    )
    marked = mark_exact_duplicates(
        lowercased.withColumn("text_sha256", sha2("text", 256)), keep="largest"
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in more than 1% of the documents from the same source."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return drop_boilerplate(docs, host=col("source"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    decoded = bpe.decode(
        bpe.encode(_read_texts(spark, data_dir), tokenizer_file), tokenizer_file
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )
