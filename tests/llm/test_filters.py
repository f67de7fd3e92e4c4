"""Tests for the learned quality and toxicity filters: held-out accuracy, exact statistics and edge cases."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from ordermill.llm import quality_ranker, queries
from ordermill.llm.decision_list import Condition, DecisionList, learn_decision_list
from ordermill.llm.quality_rules import apply_quality_rules, drop_low_quality
from ordermill.llm.queries import read_corpus_table, read_training_labels
from ordermill.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from ordermill.llm.training import (
    fit_logistic,
    is_held_out,
    sample_labelled_rows,
    logistic,
)
from ordermill.sources.tables import literal_frame
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    insulting,
    prose,
    make_documents_df,
    split_words,
    write_corpus,
)

SCORERS = [(queries.quality_scores, 1, 0.3), (queries.toxicity_scores, 2, 0.5)]


@pytest.fixture(scope="module")
def misleading_dir(spark, tmp_path_factory, corpus_dir):
    """Write the corpus with every held-out label flipped, to detect leakage of those labels into training."""
    flipped_if_held_out = {
        name: F.abs(col(name) - is_held_out().cast("int"))
        for name in ("quality", "toxic")
    }
    labels = read_corpus_table(spark, corpus_dir, "labels").withColumns(
        flipped_if_held_out
    )
    folder = tmp_path_factory.mktemp("misleading")
    return write_corpus(
        folder,
        documents=read_corpus_table(spark, corpus_dir, "documents"),
        labels=labels,
    )


@pytest.mark.parametrize(("query", "label", "pass_score"), SCORERS)
def test_predicts_held_out_labels_without_leakage(
    spark, corpus_dir, misleading_dir, labelled_texts, query, label, pass_score
):
    rows = query(spark, corpus_dir).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == list(range(len(labelled_texts)))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= pass_score)
        for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == labelled_texts[row.doc_id][label]
                for row in rows[:400]
                if row.held_out
            ]
        )
        > 0.97
    )
    assert_same_rows(query(spark, misleading_dir), rows)


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS], ids=["no documents", "odd documents"]
)
def test_rejects_no_documents_without_labels(spark, tmp_path, texts):
    labels = literal_frame(spark, [], "doc_id long, quality int, toxic int")
    data_dir = write_corpus(tmp_path, documents=documents(spark, texts), labels=labels)
    assert_same_rows(
        queries.quality_scores(spark, data_dir).select("predicted"), [(1,)] * len(texts)
    )
    assert_same_rows(
        queries.toxicity_scores(spark, data_dir).select("predicted"),
        [(0,)] * len(texts),
    )


def test_labelled_sample_is_bounded_and_deduplicated_by_id(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d"), (4, "e")]
    )
    labels = literal_frame(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (4, 1), (9, 1)],
        "doc_id long, y int",
    )
    assert_same_rows(
        sample_labelled_rows(docs, labels, "y", "text", "doc_id", 9),
        [(1, 1, "b"), (2, 0, None), (4, 1, "e")],
    )
    assert sample_labelled_rows(docs, labels, "y", "text", "doc_id", 2).count() == 2


def test_fit_logistic_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < logistic(differences @ weights)
    fitted, _ = fit_logistic(
        np.where(first_wins[:, None], differences, -differences), penalty=1.0
    )
    assert np.allclose(fitted, weights, atol=0.1)


def test_ranker_learns_pairwise_preferences_and_rejects_bottom_quantile(spark):
    texts = [prose(0).replace(" ", " # ", 3 * grade) for grade in range(20)]
    docs = documents(spark, texts).withColumns(
        {"features": lit(1), "strength": lit(2), "score": lit("old")}
    )
    pairs = [
        *((grade, grade + 1) for grade in range(19)),
        (0, 1),
        (3, 3),
        (None, 1),
        (77, 1),
    ]
    features_df = quality_ranker.with_features(docs)
    weights = quality_ranker.fit_ranker(
        features_df, literal_frame(spark, pairs, "winner long, loser long")
    )
    ranked = quality_ranker.with_strength(
        features_df.union(features_df.withColumn("doc_id", lit(None))), weights
    )
    scored = quality_ranker.classify(
        ranked, quality_ranker.strength_quantiles(ranked, [0.25])[0]
    )
    rows = scored.orderBy(desc("score"), "doc_id").collect()
    assert [row.doc_id for row in rows] == [
        doc_id for grade in range(20) for doc_id in (None, grade)
    ]
    assert [row.predicted for row in rows] == [1] * 32 + [0] * 8 and rows[
        31
    ].score == 0.5


@pytest.fixture(scope="module")
def toxicity_model(spark, corpus_dir):
    return train_toxicity_model(
        read_corpus_table(spark, corpus_dir, "documents"),
        read_training_labels(spark, corpus_dir),
    )


def test_only_toxic_windows_compress_better_regardless_of_case_and_punctuation(
    toxicity_model,
):
    texts = pa.array(
        [prose("plain", 2400), f"{prose('long', 24_000)} “{TOXIC_WORDS[4].upper()}”!"]
    )
    clean_savings, toxic_savings = toxicity_model.dictionaries.savings(texts)
    assert (
        not clean_savings.any()
        and not toxic_savings[:-1].any()
        and toxic_savings[-1] >= toxicity_model.window_threshold
    )


def test_toxicity_filter_handles_nulls_duplicates_and_column_conflicts(
    spark, toxicity_model
):
    non_toxic_rows = [(None, prose("new")), (1, None), (1, None), (2, "")]
    docs = make_documents_df(
        spark, [*non_toxic_rows, (None, insulting("new"))]
    ).withColumn("score", lit("own"))
    assert_same_rows(
        score_toxicity(docs, toxicity_model).select("predicted"), [(0,)] * 4 + [(1,)]
    )
    assert_same_rows(
        drop_toxic(docs, toxicity_model), [(*row, "own") for row in non_toxic_rows]
    )


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    fails_checks = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        fails_checks,
    )


def test_quality_verdicts_match_reference_counts_and_labels(
    spark, misleading_dir, labelled_texts
):
    expected = [
        (
            doc_id,
            *reference_quality_counts(text),
            quality != 0 and not reference_quality_counts(text)[-1],
        )
        for doc_id, (text, quality, _) in enumerate(labelled_texts)
    ]
    assert_same_rows(
        queries.quality_verdicts(spark, misleading_dir).drop("failed_rule"), expected
    )


def test_decision_list_recovers_two_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    statistics = {name: rng.random(6000) for name in "abcd"}
    is_target = ((statistics["a"] > 0.6) & (statistics["b"] <= 0.5)) | (
        statistics["c"] > 0.9
    )
    rules = learn_decision_list(
        statistics, is_target ^ (rng.random(6000) < 0.02), min_support=20
    ).rules
    actual = [
        sorted((c.statistic, c.comparison, round(c.threshold, 1)) for c in rule)
        for rule in rules
    ]
    assert sorted(actual) == [[("a", ">", 0.6), ("b", "<=", 0.5)], [("c", ">", 0.9)]]


@pytest.mark.parametrize("is_target", [[], [True] * 9, [False] * 9, [True, False] * 5])
def test_decision_list_learns_no_rules_from_constant_features(is_target):
    assert (
        learn_decision_list(
            {"a": np.ones(len(is_target))}, np.array(is_target, bool)
        ).rules
        == ()
    )


def test_rules_apply_in_order_in_one_scan_without_python_udfs(
    spark, corpus_dir, capsys
):
    rules = DecisionList(
        (
            (Condition("symbols_per_word", ">", 0.5),),
            (Condition("capital_share", ">", 0.5),),
        )
    )
    half_repeated = " ".join([*map(str, range(25)), *["x"] * 25])
    rows = [
        (None, half_repeated),
        (1, f"{half_repeated} x"),
        (2, prose(0).upper().replace(" ", "# ")),
        (3, None),
    ]
    docs = make_documents_df(spark, rows * 2).withColumns(
        {"counts": lit(1), "kept": lit("own")}
    )
    expected = [
        (None, True, None),
        (1, False, None),
        (2, False, "symbols_per_word > 0.5"),
        (3, False, None),
    ]
    assert_same_rows(
        apply_quality_rules(docs, rules).select("doc_id", "kept", "failed_rule"),
        expected * 2,
    )
    assert_same_rows(drop_low_quality(docs, rules), [(*rows[0], 1, "own")] * 2)

    drop_low_quality(read_corpus_table(spark, corpus_dir, "documents"), rules).explain()
    plan = capsys.readouterr().out
    assert plan.count("sort_array") == 1 and not re.search(
        "Python|Arrow|Pandas|Exchange", plan
    )


def test_models_round_trip_through_save_and_load(spark, tmp_path, toxicity_model):
    rules = DecisionList(
        (
            (Condition("a", ">", 0.1), Condition("b", "<=", 1 / 3)),
            (Condition("c", ">", 1e-9),),
        )
    )
    for i, model in enumerate([toxicity_model, rules, DecisionList()]):
        model.save(spark, f"{tmp_path}/{i}.json")
        assert type(model).load(spark, f"{tmp_path}/{i}.json") == model
    ranker = {
        name: 1 / (index - 2.5) for index, name in enumerate(quality_ranker.FEATURES)
    }, -0.1
    quality_ranker.save_ranker(spark, f"{tmp_path}/ranker.json", *ranker)
    assert quality_ranker.load_ranker(spark, f"{tmp_path}/ranker.json") == ranker


def test_save_rejects_existing_file_and_load_rejects_missing_or_invalid_file(
    spark, tmp_path
):
    quality_ranker.save_ranker(spark, f"{tmp_path}/ranker.json", {}, 0.0)
    with pytest.raises(FileExistsError):
        DecisionList().save(spark, f"{tmp_path}/ranker.json")
    with pytest.raises(FileNotFoundError):
        DecisionList.load(spark, f"{tmp_path}/missing.json")
    # Simulate a file truncated by an interrupted write.
    (tmp_path / "cut.json").write_text('{"decision list": [[{"stat')
    for name in ("ranker", "cut"):
        with pytest.raises(ValueError, match="no whole decision list"):
            DecisionList.load(spark, f"{tmp_path}/{name}.json")
