"""Persist trained filter models as small JSON files so they can be reused on other corpora."""

from typing import Any

from pyspark.sql import SparkSession

from ordermill.sources import files


def write_model(
    spark: SparkSession, path: str, model_type: str, model_data: Any
) -> None:
    """Write a model to a new file. Existing files are never overwritten, since other jobs may depend on them."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    files.write_note(spark, path, {model_type: model_data})


def read_model(spark: SparkSession, path: str, model_type: str) -> Any:
    """Read a model saved by `write_model`. Raise if the file is missing, truncated or holds another model type."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    payload = files.read_json_metadata(spark, path, {})
    if model_type not in payload:
        raise ValueError(f"{path} holds no whole {model_type}")
    return payload[model_type]
