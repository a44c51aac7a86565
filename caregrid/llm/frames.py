"""Small helpers for DataFrames: output schemas, scratch tables, words counted in SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from ..session import fresh_run_dir

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def extended_schema(frame: DataFrame, added: str) -> StructType:
    """The schema of ``frame`` followed by the columns of a DDL string."""
    return StructType([*frame.schema.fields, *StructType.fromDDL(added).fields])


#: Text sent to a Python worker at a time; a single longer row still goes whole.
BATCH_BYTES = 4 << 20


def map_texts(frame: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` for rows with long texts.

    Spark limits its batches by rows only, so the session gets a limit in bytes unless it has one.
    """
    conf = frame.sparkSession.conf
    if conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return frame.mapInArrow(function, schema)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` as a table in the shared checkpoint folder and read it back.

    It is computed once, however often it is read, and survives lost executors.
    """
    path = fresh_run_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def words_of(text: str | Column) -> Column:
    """The words of a text as an array; empty for a null text."""
    trimmed = F.btrim(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long")


#: Up to so many ids are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def with_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose doc_id is in ``ids`` (distinct doc_id, a stored table)."""
    return documents.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")
