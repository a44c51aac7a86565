"""An incremental refresh leaves the same tables as a full refresh over the changed raw rows."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from caregrid.plans import medallion
from caregrid.sources import tables
from caregrid.sources.tables import RawTables, read_published
from tests.helpers import rows_of_spark

DERIVED = medallion.SILVER + medallion.GOLD


def contents(spark, root, name):
    table = read_published(spark, name, root)
    return rows_of_spark(table, sorted(table.columns))


@pytest.fixture(scope="module")
def expected(spark, small_dir):
    """All tables after a full refresh over the raw rows that the recrawls leave, worked out row by row."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("pincode_directory", "district_indicators"):
        shutil.copytree(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet") if os.path.isdir(
            f"{small_dir}/{name}.parquet") else shutil.copy(f"{small_dir}/{name}.parquet", folder)
    raw = RawTables(spark, small_dir)
    last = {}
    for r in sorted(raw.facility_recrawls.collect(), key=lambda r: (r.landed_at, r.change_id)):
        last[r.unique_id] = r
    columns = raw.facilities.columns
    rows = [tuple(r) for r in raw.facilities.collect() if r.unique_id not in last]
    rows += [tuple(r[c] for c in columns) for r in last.values() if r.op != "delete"]
    spark.createDataFrame(rows, raw.facilities.schema).write.parquet(f"{folder}/facilities.parquet")
    medallion.refresh(spark, folder, f"{folder}/tables")
    return {name: contents(spark, f"{folder}/tables", name) for name in DERIVED}


def test_a_stopped_run_is_completed_by_the_next(spark, small_dir, expected, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = []

    def stop_at_the_third(*args):
        written.append(args)
        if len(written) == 3:
            raise RuntimeError("stopped")
        return tables.publish_changes(*args)

    with monkeypatch.context() as m:
        m.setattr(medallion, "publish_changes", stop_at_the_third)
        with pytest.raises(RuntimeError):
            medallion.refresh_changed(spark, small_dir, root)
    assert len(written) == 3 and not medallion.refresh_changed(spark, small_dir, root).isEmpty()
    for name in DERIVED:
        assert contents(spark, root, name) == expected[name], name


def test_without_recrawls_nothing_changes(spark, small_dir):
    from caregrid.operators.recrawls import changed_listings
    raw = RawTables(spark, small_dir)
    one_row = raw.facilities.groupBy("unique_id").count().where("count = 1").select("unique_id")
    same = raw.facilities.join(one_row, "unique_id", "left_semi").select(
        F.lit(1).alias("change_id"), F.lit("upsert").alias("op"), F.current_timestamp().alias("landed_at"), *raw.facilities.columns)
    gone = same.limit(1).withColumn("op", F.lit("delete")).withColumn("unique_id", F.lit("never seen"))
    for recrawls in (raw.facility_recrawls.limit(0), same.unionByName(gone)):
        assert changed_listings(raw.facilities, recrawls, lambda df: df)[0].isEmpty()
