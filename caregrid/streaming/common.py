"""Shared plumbing for file-sourced, foreachBatch-driven streams.

What a stream must remember lies in Spark's own keyed state, so no batch reads earlier
input or output again.  Progress, state and results have fixed places in the shared
checkpoint folder: the next run of the same stream goes on where the last one stopped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import stream_state_path

BATCH_COL = "batch_id"


def read_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def batch_dir(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Idempotent per-batch write: a replayed batch overwrites only its own folder."""
    df.write.mode("overwrite").parquet(batch_dir(sink, batch_id))


def read_batches(spark: SparkSession, sink: str) -> DataFrame | None:
    """All committed batch outputs of a sink."""
    from ..sources.tables import _fs
    fs, jpath = _fs(spark, sink)
    paths = [status.getPath().toString() for status in (fs.listStatus(jpath) if fs.exists(jpath) else [])
             if status.getPath().getName().startswith(BATCH_COL + "=") and fs.exists(status.getPath().suffix("/_SUCCESS"))]
    return spark.read.option("basePath", sink).parquet(*paths) if paths else None


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str = "append") -> None:
    """Process everything currently available, then stop (restartable from ``checkpoint``)."""
    q = (stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
         .foreachBatch(handler).trigger(availableNow=True).start())
    q.awaitTermination()


def run_locations(spark: SparkSession, name: str, folder: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Sink and checkpoint folders; those that belong to the stream's name and input folder when not given."""
    base = stream_state_path(spark, f"{name}-{hashlib.md5(folder.encode()).hexdigest()[:12]}")
    return sink or f"{base}/sink", checkpoint or f"{base}/checkpoint"


def latest_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the highest batch per key (the fold's current value)."""
    return (df.groupBy(*key).agg(F.max_by(F.struct(*[c for c in df.columns if c not in key]), F.col(BATCH_COL))
                                 .alias("_r"))
            .select(*key, "_r.*"))
