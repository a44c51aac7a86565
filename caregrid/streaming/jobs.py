"""Streaming jobs: silver incremental, submission intake, shortlist fold, search answers, demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import cleaning, intake, requests as RQ, search, state
from ..plans.lakehouse import materialize
from ..sources.schemas import FACILITIES, FACILITY_SUBMISSIONS, SEARCH_REQUESTS, SHORTLIST_CHANGES
from .common import BATCH_COL, latest_per_key, read_batches, read_stream, run_available, run_locations, write_batch


# --- silver ------------------------------------------------------------------

def run_silver_stream(spark: SparkSession, folder: str, pattern: str | None = None, sink: str | None = None,
                      checkpoint: str | None = None, max_files: int | None = None) -> str:
    """Clean newly landed listing files into the silver table (same code as the batch job)."""
    sink, checkpoint = run_locations(spark, "silver_incremental", folder, sink, checkpoint)
    src = read_stream(spark, folder, FACILITIES, pattern, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(cleaning.clean_facilities(batch), sink, batch_id)

    run_available(src, handle, checkpoint)
    return sink


SILVER_STREAM_COLUMNS = ["unique_id", "name", "latitude", "longitude", "specialty_count", "distinct_source_count"]


def silver_rows(spark: SparkSession, sink: str) -> DataFrame:
    out = read_batches(spark, sink)
    if out is None:
        return spark.createDataFrame([], "unique_id string, name string, latitude double, longitude double, "
                                         "specialty_count int, distinct_source_count int")
    return out.select(*SILVER_STREAM_COLUMNS)


# --- submission intake -------------------------------------------------------

def run_intake_stream(spark: SparkSession, folder: str, pattern: str | None = None, sink: str | None = None,
                      checkpoint: str | None = None, max_files: int | None = None) -> str:
    """Stage valid submissions and quarantine the others, by the first row of each id.

    The stream's state holds the earliest row (submitted_at, then payload) of every id.  An earlier row that arrives late
    replaces what was decided before; repeats stage nothing twice.
    """
    sink, checkpoint = run_locations(spark, "submission_intake", folder, sink, checkpoint)
    src = read_stream(spark, folder, FACILITY_SUBMISSIONS, pattern, max_files)
    row = F.struct("submission_type", "submitted_by", "submitted_at", "payload")
    first = src.groupBy("id").agg(F.min_by(row, F.struct("submitted_at", "payload")).alias("first"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = materialize(intake.validation_reasons(batch.select("id", "first.*")))
        write_batch(judged.where("valid").select("id", "submission_type", "submitted_by", "submitted_at",
                                                 F.lit("pending").alias("status"), F.col("clean_name").alias("name")),
                    f"{sink}/staged", batch_id)
        write_batch(judged.where("not valid").select("id", "submission_type", "submitted_at", "reasons"), f"{sink}/quarantine", batch_id)

    run_available(first, handle, checkpoint, "update")
    return sink


def _standing(spark: SparkSession, sink: str, kind: str, other: str) -> DataFrame:
    """The last row of each id in one output, unless the id went to the other one later."""
    own, left = (latest_per_key(read_batches(spark, f"{sink}/{k}"), ["id"]) for k in (kind, other))
    later = left.select("id", F.col(BATCH_COL).alias("later"))
    return own.join(later, "id", "left").where(f"later is null or later < {BATCH_COL}").drop("later", BATCH_COL)


def staged_submissions(spark: SparkSession, sink: str) -> DataFrame:
    return _standing(spark, sink, "staged", "quarantine")


def quarantined_submissions(spark: SparkSession, sink: str) -> DataFrame:
    return _standing(spark, sink, "quarantine", "staged")


# --- shortlist fold ----------------------------------------------------------

def run_shortlist_stream(spark: SparkSession, folder: str, pattern: str | None = None, sink: str | None = None,
                         checkpoint: str | None = None, max_files: int | None = None) -> str:
    """Keep shortlist state current.

    The stream's state holds the changes of every shortlist.  A batch folds those of the shortlists that it touches anew, in
    the order of their event times, so late changes take their place.
    """
    sink, checkpoint = run_locations(spark, "shortlist_fold", folder, sink, checkpoint)
    src = read_stream(spark, folder, SHORTLIST_CHANGES, pattern, max_files)
    change = F.struct(*[c for c in src.columns if c not in ("shortlist_id", "received_at")])
    histories = src.groupBy("shortlist_id").agg(F.collect_set(change).alias("changes"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        folded = state.fold_shortlists(batch.select("shortlist_id", F.inline("changes"))).withColumn("exists", F.lit(True))
        write_batch(batch.select("shortlist_id").join(folded, "shortlist_id", "left"), sink, batch_id)

    run_available(histories, handle, checkpoint, "update")
    return sink


def shortlist_state(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(read_batches(spark, sink), ["shortlist_id"]).filter("exists").select(*state.SHORTLIST_COLUMNS)


# --- search answers ----------------------------------------------------------

def run_search_stream(spark: SparkSession, folder: str, gold: DataFrame, pattern: str | None = None,
                      sink: str | None = None, checkpoint: str | None = None, max_files: int | None = None,
                      index: DataFrame | None = None) -> str:
    """Answer each newly arrived search against the static gold table.

    The stream's state holds the ids of all answered searches, so a repeated request gets no second answer.  ``index`` is
    the published text index of ``gold``; it is built once when not given.
    """
    sink, checkpoint = run_locations(spark, "search_topk", folder, sink, checkpoint)
    listings = search.listing_text(gold)
    index = index or materialize(search.listing_postings(listings))
    src = read_stream(spark, folder, SEARCH_REQUESTS, pattern, max_files).dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        req = search.prepare_requests(materialize(batch))
        write_batch(search.topk_substring(req, listings, persist=lambda _: index, store=materialize).select(*search.TOPK_COLUMNS), sink, batch_id)

    run_available(src, handle, checkpoint)
    return sink


def search_answers(spark: SparkSession, sink: str) -> DataFrame:
    rows = read_batches(spark, sink)
    if rows is None:
        return spark.createDataFrame([], "request_id bigint, unique_id string, text_score double, "
                                         "distance_km double, rank_score double, rank int")
    return rows.select(*search.TOPK_COLUMNS)


# --- hourly demand -----------------------------------------------------------

LATENESS = "7 days"
PLACED_SEARCH = "request_id bigint, requested_at timestamp, place_id bigint, user_email string, batch_id int"


def run_demand_stream(spark: SparkSession, folder: str, gazetteer: DataFrame, pattern: str | None = None,
                      sink: str | None = None, checkpoint: str | None = None, max_files: int | None = None) -> str:
    """Count searches and users per one-hour event-time window and resolved place.

    A first stream resolves the place of each arriving search; a second one counts what it wrote.  The state of a window
    holds the distinct searches and users of its hour.  Seven days behind the newest search it closes: its counts are final
    and its state is dropped.
    """
    sink, checkpoint = run_locations(spark, "hourly_demand", folder, sink, checkpoint)
    src = read_stream(spark, folder, SEARCH_REQUESTS, pattern, max_files)

    def place(batch: DataFrame, batch_id: int) -> None:
        req = search.prepare_requests(materialize(batch))
        matches = RQ.gazetteer_match(RQ.place_text(req, RQ.parse_queries(req)), gazetteer)
        write_batch(req.join(matches.select("request_id", "place_id"), "request_id", "left")
                    .select("request_id", "requested_at", "place_id", "user_email"), f"{sink}/placed", batch_id)

    run_available(src, place, f"{checkpoint}/placed")
    placed = read_stream(spark, f"{sink}/placed", StructType.fromDDL(PLACED_SEARCH), max_files=max_files)
    counts = placed.withWatermark("requested_at", LATENESS).groupBy(F.window("requested_at", "1 hour"), "place_id").agg(
        F.size(F.collect_set("request_id")).cast("bigint").alias("n_requests"),
        F.size(F.collect_set("user_email")).cast("bigint").alias("n_users"))

    def count(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.col("window.start").alias("window_start"), "place_id", "n_requests", "n_users"),
                    f"{sink}/counts", batch_id)

    run_available(counts, count, f"{checkpoint}/counts", "update")
    return sink


def demand_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The counts of all windows; those of windows that are still open may grow."""
    return latest_per_key(read_batches(spark, f"{sink}/counts"), ["window_start", "place_id"]).drop(BATCH_COL)
