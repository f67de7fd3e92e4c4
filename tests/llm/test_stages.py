"""Tests for checkpointed stages: resuming after a failure, detecting changed inputs and cleaning up scratch space."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import concat_ws, lit, raise_error

from ordermill.llm.stages import run_stages
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import literal_frame
from tests.llm.corpus import documents, write_corpus


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = literal_frame(spark, [(0, 1, 0)], "doc_id long, quality int, toxic int")
    return write_corpus(
        tmp_path / "tables", documents=documents(spark, ["start"]), labels=labels
    )


@pytest.fixture
def calls():
    return []


@pytest.fixture
def chain(calls):
    """Return a factory for stages that each materialize their input and append their name to every text."""

    def make_stage(name):
        def stage(spark, docs, data_dir):
            calls.append(name)
            return materialize(docs).withColumn(
                "text", concat_ws(" ", "text", lit(name))
            )

        return name, stage

    return lambda *names: list(map(make_stage, names))


def read_sorted_texts(spark, path):
    return sorted(row.text for row in spark.read.parquet(path).collect())


def test_run_resumes_after_last_completed_stage(
    spark, tmp_path, data_dir, chain, calls
):
    def fail_on_write(spark, docs, data_dir):
        return docs.withColumn("text", raise_error("stopped").cast("string"))

    output_dir = str(tmp_path / "out")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_stages(spark, [*chain("a"), ("b", fail_on_write)], data_dir, output_dir)
    results = run_stages(spark, chain("a", "b"), data_dir, output_dir)
    assert run_stages(spark, chain("a", "b"), data_dir, output_dir) == results
    assert calls == ["a", "b"]
    assert [read_sorted_texts(spark, path) for path in results.values()] == [
        ["start a"],
        ["start a b"],
    ]


def test_inserting_stage_reruns_downstream_stages(
    spark, tmp_path, data_dir, chain, calls
):
    run_stages(spark, chain("a", "c"), data_dir, str(tmp_path / "out"))
    results = run_stages(spark, chain("a", "b", "c"), data_dir, str(tmp_path / "out"))
    assert calls == ["a", "c", "b", "c"] and read_sorted_texts(spark, results["c"]) == [
        "start a b c"
    ]


@pytest.mark.parametrize("table", ["documents", "labels"])
def test_changed_inputs_trigger_rerun_and_preserve_previous_results(
    spark, tmp_path, data_dir, chain, calls, table
):
    first_run = run_stages(spark, chain("a"), data_dir, str(tmp_path / "out"))
    path = f"{data_dir}/{table}.parquet"
    spark.read.parquet(path).write.mode("append").parquet(path)
    second_run = run_stages(spark, chain("a"), data_dir, str(tmp_path / "out"))
    assert (
        calls == ["a", "a"]
        and second_run != first_run
        and read_sorted_texts(spark, first_run["a"]) == ["start a"]
    )


def test_only_final_result_remains_in_scratch_space(
    spark, configure, tmp_path, data_dir, chain
):
    scratch_dir = tmp_path / "scratch"
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(scratch_dir),
        }
    )
    [(name, path)] = run_stages(spark, chain("a", "b", "c"), data_dir).items()
    assert name == "c" and read_sorted_texts(spark, path) == ["start a b c"]
    assert {file.parent for file in scratch_dir.rglob("*.parquet")} == {Path(path)}


def test_rejects_duplicate_stage_names(spark, chain):
    with pytest.raises(ValueError, match="name of its own"):
        run_stages(spark, chain("a", "a"), "unread")
