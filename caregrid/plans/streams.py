"""Streaming jobs over the landed files of a data folder, until everything available is processed.

Progress and results are kept per input: a job that was stopped goes on where it was, and one that had ended finds
nothing to do and returns the same rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..operators import search
from ..session import stream_state_path
from ..sources.tables import input_state, is_folder, raw_path
from ..streaming import jobs
from .search import SearchContext


def _kept(spark: SparkSession, data_dir: str, name: str, table: str, *others: str) -> dict[str, str]:
    """Where a stream over one raw table reads from and keeps its results and progress.

    A table is one file of the data folder or a folder of files; Spark streams the files of a folder.  A replaced table
    starts a stream of its own, as do other tables that the results depend on.
    """
    state = repr([input_state(spark, raw_path(data_dir, t)) for t in (table, *others)])
    base = stream_state_path(spark, f"{name}-{hashlib.md5(state.encode()).hexdigest()[:12]}")
    path = raw_path(data_dir, table)
    files = {"folder": path} if is_folder(spark, path) else {"folder": data_dir, "pattern": f"{table}.parquet"}
    return {**files, "sink": f"{base}/sink", "checkpoint": f"{base}/checkpoint"}


def silver_incremental_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _kept(spark, data_dir, "silver_incremental", "facilities")
    return jobs.silver_rows(spark, jobs.run_silver_stream(spark, **kept))


def submission_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _kept(spark, data_dir, "submission_intake", "facility_submissions")
    return jobs.staged_submissions(spark, jobs.run_intake_stream(spark, **kept))


def shortlist_fold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _kept(spark, data_dir, "shortlist_fold", "shortlist_changes")
    return jobs.shortlist_state(spark, jobs.run_shortlist_stream(spark, **kept))


def search_topk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = SearchContext(spark, data_dir)
    kept = _kept(spark, data_dir, "search_topk", "search_requests", "facilities", "pincode_directory")
    index = ctx.kept(search.TEXT_INDEX, lambda: search.listing_postings(ctx.listings))
    return jobs.search_answers(spark, jobs.run_search_stream(spark, gold=ctx.gold, index=index, **kept))


def hourly_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = _kept(spark, data_dir, "hourly_demand", "search_requests", "place_gazetteer")
    gazetteer = SearchContext(spark, data_dir).raw.place_gazetteer
    return jobs.demand_counts(spark, jobs.run_demand_stream(spark, gazetteer=gazetteer, **kept))
