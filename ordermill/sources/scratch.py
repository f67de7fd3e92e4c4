"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources import files

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, scoped: bool = True) -> str:
    """Make a new folder under `spark.checkpoint.dir`. It ends with the application or, if `scoped`, its scope."""
    folder = f"{_shared_root(spark)}/ordermill-{uuid.uuid4().hex}"
    cleanup = files.make_temporary_folder(spark, folder)
    if scoped and (scope := _active_scope.get()):
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in a long-running job."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def _write_and_reread(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, scoped: bool = True, **options: str) -> DataFrame:
    """Write a DataFrame to a scratch table with the given Parquet writer `options`, and read it back.

    Use this to reuse a result across several steps, or to truncate lineage in a loop. Column pruning still applies,
    the optimizer gets accurate size statistics, and the data survives executor loss.
    """
    return _write_and_reread(
        rows, create_scratch_folder(rows.sparkSession, scoped), **options
    )


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete any intermediate scratch tables it created."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_reread(build_df(), folder)
