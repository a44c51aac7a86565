"""Which listings changed since the raw table was last published, and their raw rows before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_recrawls(recrawls: DataFrame) -> DataFrame:
    """The change that landed last for each listing (ties: the larger change_id)."""
    latest = F.max_by(F.struct(*recrawls.columns), F.struct("landed_at", "change_id"))
    return recrawls.groupBy("unique_id").agg(latest.alias("last")).select("last.*")


def changed_listings(raw: DataFrame, recrawls: DataFrame, store) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(ids, rows before, rows after) of all listings whose raw rows differ after the recrawls.

    A delete removes all raw rows of its listing, and any other change replaces them by one row.  A listing that had
    just this one row before, or none before a delete, is unchanged.  The raw table is read once and only rows of recrawled
    listings are shuffled.  ``store`` cuts the lineage of what is read several times.
    """
    latest = store(latest_recrawls(recrawls))
    before = store(raw.join(latest.select("unique_id"), "unique_id", "left_semi").select(*raw.columns))
    whole_row = F.struct(*raw.columns)
    known = before.groupBy("unique_id").agg(F.count("*").alias("copies"), F.max(whole_row).alias("known"))
    same = F.when(F.col("op") == "delete", F.col("copies").isNull()).otherwise(
        (F.col("copies") == 1) & F.col("known").eqNullSafe(whole_row))
    changed = store(latest.join(known, "unique_id", "left").where(~F.coalesce(same, F.lit(False))).select("op", *raw.columns))
    ids = changed.select("unique_id")
    return ids, before.join(ids, "unique_id", "left_semi").select(*raw.columns), changed.where("op <> 'delete'").drop("op")
