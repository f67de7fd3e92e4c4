"""Run a pipeline of corpus stages, checkpointing each to Parquet before the next one reads it.

Each stage writes to `<stage>/from-<upstream_id>/<attempt>`. The upstream id is a fingerprint of the input files
for the first stage, and the previous stage's attempt id for the rest. A checkpoint is therefore reused only if
everything upstream is unchanged, and nothing is ever overwritten.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from ordermill.llm.queries import read_corpus_table
from ordermill.sources import files
from ordermill.sources.scratch import create_scratch_folder, scratch_scope
from ordermill.sources.tables import SUCCESS_MARKER_OPTIONS, table_path

# Takes a SparkSession, the previous stage's output documents, and the input table directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> str:
    """Hash the path, size and modification time of every `documents` and `labels` file without opening it."""
    documents_path = table_path(data_dir, "documents")
    labels_path = table_path(data_dir, "labels")
    paths = (
        [documents_path, labels_path]
        if files.exists(spark, labels_path)
        else [documents_path]
    )
    listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return (
        listing.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or "nothing"
    )


def _find_completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    return next(
        (
            name
            for name in files.list_subfolders(spark, stage_dir)
            if files.is_write_complete(spark, f"{stage_dir}/{name}")
        ),
        None,
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> dict[str, str]:
    """Run the named stages in order on the `documents` table and return the retained output directories by stage.

    With `output_dir`, all outputs are retained there, and a rerun resumes after the last completed stage. The
    pipeline restarts if the documents or labels have changed. Checkpoints are keyed by stage name, so rename a
    stage when its code or settings change. Without `output_dir`, each output is deleted from scratch space as soon
    as the next is written, so at most two exist at once. A stage's temporary tables are always deleted when it ends.
    """
    if len(dict(stages)) < len(stages):
        raise ValueError("Each stage needs a name of its own")
    root = output_dir or create_scratch_folder(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    upstream_id = _fingerprint_inputs(spark, data_dir)
    output_paths, cleanup_callbacks = {}, {}
    for name, stage in stages:
        stage_dir = f"{root}/{name}/from-{upstream_id}"
        completed_attempt = _find_completed_attempt(spark, stage_dir)
        upstream_id = completed_attempt or uuid.uuid4().hex
        attempt_dir = f"{stage_dir}/{upstream_id}"
        if not completed_attempt:
            cleanup_callbacks[name] = files.make_new_folder(spark, attempt_dir)
            with scratch_scope():
                stage(spark, docs, data_dir).write.mode("append").options(
                    **SUCCESS_MARKER_OPTIONS
                ).parquet(attempt_dir)
        if output_paths and not output_dir:
            previous_stage, _ = output_paths.popitem()
            cleanup_callbacks[previous_stage]()
        docs, output_paths[name] = spark.read.parquet(attempt_dir), attempt_dir
    return output_paths
