"""Replaying a stored capture table as a file stream.

The file source hands out files in the order they were written, so writing
one day folder after another gives a stream whose event time moves forward
the way live collection did.  Each day is written by a distributed job; only
the list of day folders passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_replay(captures: DataFrame, path: str, day_column: str = "capture_date") -> list:
    """Write ``captures`` under ``path`` one day at a time, in day order."""
    days = [r[0] for r in captures.select(day_column).distinct().orderBy(day_column).collect()]
    for day in days:
        day_rows = captures.filter(F.col(day_column).isNull() if day is None else (F.col(day_column) == F.lit(day)))
        day_rows.write.mode("append").parquet(path)
    return days


def read_replay(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """The replayed table as a stream, ``files_per_batch`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, schema, files_per_batch: int = 64) -> DataFrame:
    """A stored table (``<folder>/<name>.parquet``, a file or a folder of files)
    as a file stream.  New files landing there are picked up by later batches.
    The path is given as a one-character glob so a single file is accepted as
    a stream source."""
    path = f"{folder.rstrip('/')}/{name}.parque[t]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
