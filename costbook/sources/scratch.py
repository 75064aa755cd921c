"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from costbook.errors import CostingError
from costbook.sources.folders import Folder
from costbook.sources.parquet import WRITE_OPTIONS

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one if unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise CostingError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="costbook-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty checkpoint subdirectory that is deleted when the application exits."""
    parent = Folder(spark, get_checkpoint_dir(spark))
    name = f"costbook-{uuid.uuid4().hex}"
    parent.create_temporary(name)
    return f"{parent.location}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, for reuse or to truncate its lineage.

    Parquet works better than a cache or an RDD checkpoint here: each consumer benefits from column
    pruning, and the optimizer has accurate size statistics when it plans a join.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.options(**WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
