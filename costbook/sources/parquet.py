"""Parquet write settings that limit row group size and the number of open files."""

from __future__ import annotations

from pyspark.sql import SparkSession

# A row group is read by a single task. At Parquet's default of 128 MB that is millions of rows, so
# a month written by a few tasks would have its read parallelism limited to the same few.
ROW_GROUP_BYTES = 8 * 2**20

WRITE_OPTIONS = {"parquet.block.size": str(ROW_GROUP_BYTES)}

MAX_OPEN_FILES = 32
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task keep one file open per partition, unless the session already sets a limit.

    By default, a task sorts all its rows by partition before writing. With concurrent writers it
    buffers one row group per open file, and sorts only the rows that remain after it reaches
    MAX_OPEN_FILES partitions.
    """
    if spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)


def can_write_unsorted(spark: SparkSession, num_partitions: int) -> bool:
    """Return whether one task can write to `num_partitions` partitions without sorting."""
    return num_partitions < int(
        spark.conf.get(MAX_OPEN_FILES_SETTING, str(MAX_OPEN_FILES))
    )
