"""Derived frames of one data folder, built lazily from the raw tables.

Every property is a lazy DataFrame; nothing is computed until an action, so a
job that only needs the gold table plans exactly the scans and shuffles it
needs and Catalyst prunes the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, directory, gold
from ..session import fresh_run_dir
from ..sources.tables import RawTables, current_version, embedding_text, published, source_stamp


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a table in the session's shared checkpoint folder and read it back.

    Used where one intermediate feeds several branches of a job: it is written
    once instead of being recomputed per branch, and a lost executor costs a
    re-read rather than a recomputation from the raw tables.  The planner then
    knows its true size, where it would take rows made by ``explode`` for as
    small as the table they came from and send them all through the driver.
    """
    path = fresh_run_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Lakehouse:
    """Lazy tables of one data folder.

    With ``reuse``, tables that several jobs need are read from their published version if it was made from the same
    raw tables, and are published otherwise.
    """

    def __init__(self, spark: SparkSession, data_dir: str, reuse: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = RawTables(spark, data_dir)
        self.reuse = reuse

    def kept(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Table ``name`` from its current published version; without one, ``build`` makes it."""
        source = source_stamp(self.spark, self.data_dir)
        path = current_version(self.spark, name, source)
        return self.spark.read.parquet(path) if path else published(build(), self.spark, name, source=source)

    # silver
    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_facilities(self.raw.facilities)

    @cached_property
    def pincode_deduped(self) -> DataFrame:
        return directory.pincode_deduped(self.raw.pincode_directory)

    @cached_property
    def lookup(self) -> DataFrame:
        return directory.pincode_lookup(self.raw.pincode_directory)

    @cached_property
    def indicators(self) -> DataFrame:
        return directory.indicators_clean(self.raw.district_indicators)

    # gold
    @cached_property
    def trust(self) -> DataFrame:
        return trust.facility_trust_scores(self.clean)

    @cached_property
    def district_stats(self) -> DataFrame:
        return trust.district_facility_stats(self.trust)

    @cached_property
    def desert(self) -> DataFrame:
        return trust.desert_scores(self.indicators, self.district_stats)

    @cached_property
    def embedding_text(self) -> DataFrame:
        return embedding_text(self.spark)

    @cached_property
    def gold(self) -> DataFrame:
        def build() -> DataFrame:
            return gold.facilities_gold(self.clean, self.lookup, self.embedding_text)

        return self.kept("facilities_gold", build) if self.reuse else build()

    @cached_property
    def capability_index(self) -> DataFrame:
        return gold.capability_index(self.clean)
