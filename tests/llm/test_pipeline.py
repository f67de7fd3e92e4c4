"""Tests for the corpus pipeline: per-stage filtering and end-to-end handling of edge-case inputs."""

import numpy as np
from pyspark.sql.functions import lit

import corpus_pipeline
from ordermill.llm.queries import read_corpus_table
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import literal_frame
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, prose, write_corpus

FOOTER = "Follow us for more of the same."


def test_each_stage_removes_only_expected_content(
    spark, corpus_dir, labelled_texts, library_ids, byte_file
):
    with_footer = [
        (1000 + seed, f"{prose(1000 + seed)}\n{FOOTER}") for seed in range(10)
    ]
    near_duplicates = [
        (2000, labelled_texts[2][0]),
        (2001, f"{labelled_texts[3][0]} and a little more"),
    ]
    edge_cases = [
        (None, prose("no id")),
        (3000, prose("twice")),
        (3000, prose("twice")),
    ]
    extra_docs = literal_frame(
        spark,
        [
            (*row, None, None, None)
            for row in with_footer + near_duplicates + edge_cases
        ],
        DOCUMENTS_SCHEMA,
    )
    conflicting_columns = (
        "score",
        "counts",
        "kept",
        "site",
        "n_dropped_lines",
        "component_id",
        "start",
        "label",
        "value",
    )
    docs = (
        read_corpus_table(spark, corpus_dir, "documents")
        .union(extra_docs)
        .withColumns(dict.fromkeys(conflicting_columns, lit("own")))
    )

    def get_matching_ids(predicate):
        return {
            doc_id
            for doc_id, example in enumerate(labelled_texts)
            if predicate(*example)
        }

    expected_removals = [
        get_matching_ids(lambda text, quality, toxic: toxic == 1),
        get_matching_ids(
            lambda text, quality, toxic: quality == 0 or len((text or "").split()) < 50
        ),
        set(),
        {2000, 2001},
    ]
    expected_dtypes = docs.dtypes
    expected_ids = {row.doc_id for row in docs.collect()}
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_removals, strict=True
    ):
        docs, expected_ids = (
            materialize(stage(spark, docs, corpus_dir)),
            expected_ids - removed_ids,
        )
        rows = docs.collect()
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in rows} == expected_ids
        )
    assert all(
        FOOTER not in row.text
        and row.n_chars == len(row.text)
        and set(row[5:]) == {"own"}
        for row in rows
    )

    chunks = corpus_pipeline.pack(spark, docs, corpus_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(library_ids(byte_file, row.text)) + 1 for row in rows
    )
    [chunk] = [chunk for chunk in chunks if chunk.doc_id == 1000]
    assert np.frombuffer(chunk.token_ids, "<u4").tolist() == [
        *library_ids(byte_file, prose(1000)),
        0,
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path, corpus_dir):
    data_dir = write_corpus(
        tmp_path,
        documents=documents(spark, []),
        labels=read_corpus_table(spark, corpus_dir, "labels"),
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_cli_reports_each_stage_and_rerun_reuses_output(
    spark, tmp_path, corpus_dir, monkeypatch, capsys
):
    stages = [
        ("halve", lambda spark, docs, _: docs.where("doc_id < 200")),
        ("tag", lambda spark, docs, _: docs),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.main([corpus_dir, str(tmp_path)])
    report_rows = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [row[:2] for row in report_rows] == [["halve", "200"], ["tag", "200"]]
    result_files = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).inputFiles()
    assert result_files and all(report_rows[-1][2] in file for file in result_files)
