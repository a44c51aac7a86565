"""Streams that stop midway, or run again after new files landed, lose and repeat nothing."""

import datetime as dt
import os
import shutil
import tempfile

import pytest

from caregrid.operators.state import SHORTLIST_COLUMNS, fold_shortlists
from caregrid.plans import streams
from caregrid.sources.schemas import PLACE_GAZETTEER, RAW, SEARCH_REQUESTS
from caregrid.sources.tables import RawTables, read_raw
from caregrid.streaming import jobs


def land(spark, folder, name, frame):
    """Add one file to a folder that a stream reads."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frame.coalesce(1).write.mode("overwrite").parquet(out)
    part = next(f for f in os.listdir(out) if f.endswith(".parquet"))
    shutil.copy(f"{out}/{part}", f"{folder}/{name}.parquet")


def test_a_stopped_shortlist_stream_goes_on(spark, small_dir, monkeypatch):
    changes = RawTables(spark, small_dir).shortlist_changes
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for k, part in enumerate(changes.randomSplit([0.3, 0.3, 0.4], seed=2)):
        land(spark, folder, f"part{k}", part)
    write, batches = jobs.write_batch, []

    def stop_in_the_second(frame, sink, batch_id):
        batches.append(batch_id)
        if len(batches) == 2:
            raise RuntimeError("stopped")
        write(frame, sink, batch_id)

    monkeypatch.setattr(jobs, "write_batch", stop_in_the_second)
    with pytest.raises(Exception, match="stopped"):
        jobs.run_shortlist_stream(spark, folder, max_files=1)
    sink = jobs.run_shortlist_stream(spark, folder, max_files=1)
    assert batches == [0, 1, 1, 2]  # the batch that failed is repeated, the first isn't
    expected = sorted(map(repr, fold_shortlists(changes).select(*SHORTLIST_COLUMNS).collect()))
    assert sorted(map(repr, jobs.shortlist_state(spark, sink).collect())) == expected
    assert jobs.run_shortlist_stream(spark, folder, max_files=1) == sink and len(batches) == 4


def test_jobs_run_again_return_the_same_rows(spark, small_dir):
    for job in (streams.silver_incremental_stream, streams.submission_intake_stream, streams.hourly_demand_stream):
        first = sorted(map(repr, job(spark, small_dir).collect()))
        assert first and sorted(map(repr, job(spark, small_dir).collect())) == first, job


def test_tables_of_several_files_stream_like_single_files(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW:
        read_raw(spark, small_dir, name).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    for job in (streams.silver_incremental_stream, streams.submission_intake_stream, streams.shortlist_fold_stream,
                streams.search_topk_stream, streams.hourly_demand_stream):
        rows = sorted(map(repr, job(spark, small_dir).collect()))
        assert rows and sorted(map(repr, job(spark, folder).collect())) == rows, job


def test_demand_windows_close_after_seven_days(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    gazetteer = spark.createDataFrame([(1, "Pune", "maharashtra", 18.5, 73.8, "town")], PLACE_GAZETTEER)
    day = lambda n: dt.datetime(2025, 5, n, 10, 30)

    def searches(name, *rows):
        rows = [(i, user, at, "dialysis in Pune", None, None, None, [], 0.0, 5) for i, user, at in rows]
        land(spark, folder, name, spark.createDataFrame(rows, SEARCH_REQUESTS))
        sink = jobs.run_demand_stream(spark, folder, gazetteer, max_files=1)
        return {(r.window_start.day, r.place_id): (r.n_requests, r.n_users) for r in jobs.demand_counts(spark, sink).collect()}

    assert searches("a", (1, "ann", day(1)), (2, "ann", day(10)), (3, "bob", day(10))) == {(1, 1): (1, 1), (10, 1): (2, 2)}
    # Six days late still counts, a repeated search doesn't, and the window of the first day has closed.
    found = searches("b", (4, "ann", day(4)), (3, "bob", day(10)), (5, "bob", day(1)))
    assert found == {(1, 1): (1, 1), (4, 1): (1, 1), (10, 1): (2, 2)}
