"""Raw-table readers and an atomic, versioned table publisher.

Tables live as Parquet folders.  Publishing writes a brand-new version folder
``<table>/v=<n>``; Spark's commit protocol drops a ``_SUCCESS`` marker only
when every task has committed, and readers pick the newest version that has
one.  A run that stops midway therefore leaves the previous version visible
and rerunning simply publishes the next version.

A table with one listing's rows under each ``unique_id`` can also be brought up
to date without rewriting it: ``<table>/v=<n>.<m>`` is the m-th set of changes to
version n.  It holds all present rows of the listings that differ from that
version, and a row marked as absent for those without any.  The newest set
counts alone, and the next whole version replaces it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from .schemas import EMBEDDING_TEXT, RAW


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input table with its declared schema."""
    return spark.read.schema(RAW[name]).parquet(raw_path(data_dir, name))


class RawTables:
    """Lazy accessor for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW:
            return read_raw(self.spark, self.data_dir, name)
        raise AttributeError(name)


# --- published tables -------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


#: Marks the rows of a set of changes that stand for a listing without rows.
ABSENT = "_absent"
#: The file in a version's folder that names what it was made from.
SOURCE_FILE = "_source"
#: Raw tables that the published listing tables are made from.
LISTING_INPUTS = ["facilities", "pincode_directory", "district_indicators"]


def _versions(spark: SparkSession, base: str, committed: bool = True) -> list[tuple[int, int]]:
    """(version, set of changes) of a table's folders in order; the set is 0 for a whole version."""
    fs, jpath = _fs(spark, base)
    found = []
    for status in fs.listStatus(jpath) if fs.exists(jpath) else []:
        name = status.getPath().getName()
        whole, _, changes = name.removeprefix("v=").partition(".")
        if name.startswith("v=") and whole.isdigit() and (changes or "0").isdigit():
            if not committed or fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append((int(whole), int(changes or 0)))
    return sorted(found)


def _base(spark: SparkSession, name: str, root: str | None) -> str:
    return f"{root.rstrip('/')}/{name}" if root else table_path(spark, name)


def publish(df: DataFrame, spark: SparkSession, name: str, root: str | None = None, source: str | None = None) -> str:
    """Write ``df`` as the next version of table ``name``; returns its folder.

    The version becomes visible to :func:`read_published` only after Spark's
    job commit writes ``_SUCCESS``, so readers never see a half-written table.
    ``source`` (see :func:`source_stamp`) lets later jobs tell whether it is current.
    """
    base = _base(spark, name, root)
    version = max((v for v, _ in _versions(spark, base, committed=False)), default=0) + 1
    target = f"{base}/v={version}"
    df.write.mode("errorifexists").parquet(target)
    if source:
        fs, path = _fs(spark, f"{target}/{SOURCE_FILE}")
        out = fs.create(path)
        out.writeBytes(source)
        out.close()
    return target


def publish_changes(rows: DataFrame, changed: DataFrame, spark: SparkSession, name: str, root: str | None = None,
                    keep_earlier: bool = False) -> DataFrame:
    """Bring table ``name`` up to date for the listings ``changed`` (distinct unique_id); returns their present rows.

    ``rows`` are all their rows in the new state.  Rows of other listings stay as in the whole version, or with
    ``keep_earlier`` as the last set of changes left them.
    """
    base = _base(spark, name, root)
    version, last = _versions(spark, base)[-1]
    number = max(m for v, m in _versions(spark, base, committed=False) if v == version) + 1
    target = f"{base}/v={version}.{number}"
    marked = changed.select("unique_id", F.lit(True).alias(ABSENT)).join(rows.select("unique_id").distinct(), "unique_id", "left_anti")
    state = rows.withColumn(ABSENT, F.lit(False)).unionByName(marked, allowMissingColumns=True)
    if keep_earlier and last:
        earlier = spark.read.parquet(f"{base}/v={version}.{last}").join(changed.select("unique_id"), "unique_id", "left_anti")
        state = state.unionByName(earlier)
    state.write.mode("errorifexists").parquet(target)
    written = spark.read.parquet(target).where(~F.col(ABSENT)).drop(ABSENT)
    return written.join(changed.select("unique_id"), "unique_id", "left_semi") if keep_earlier else written


def append_new(rows: DataFrame, key: str, spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """Append the rows whose ``key`` the log ``name`` doesn't hold yet; returns the whole log.

    Each append is a version of its own, visible once it is complete, and all versions together are the log.  Repeating an
    append, also one that was stopped, adds nothing twice.
    """
    base = _base(spark, name, root)

    def log() -> DataFrame | None:
        paths = [f"{base}/v={version}" for version, _ in _versions(spark, base)]
        return spark.read.parquet(*paths) if paths else None

    rows, stored = rows.dropDuplicates([key]), log()
    fresh = rows if stored is None else rows.join(stored.select(key), key, "left_anti").select(*stored.columns)
    if stored is None or not fresh.isEmpty():
        publish(fresh, spark, name, root)
    return log()


def input_state(spark: SparkSession, path: str) -> tuple:
    """Path, bytes, files and time of change of a raw table."""
    fs, jpath = _fs(spark, path)
    size = fs.getContentSummary(jpath)
    return (fs.makeQualified(jpath).toString(), size.getLength(), size.getFileCount(),
            fs.getFileStatus(jpath).getModificationTime())


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.getFileStatus(jpath).isDirectory()


def source_stamp(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Identifies the state of all inputs of the listing tables by their paths, sizes and times of change."""
    state = [latest_version_path(spark, "facility_embeddings", root)]
    state += [input_state(spark, raw_path(data_dir, name)) for name in LISTING_INPUTS]
    return hashlib.sha256(repr(state).encode()).hexdigest()


def current_version(spark: SparkSession, name: str, source: str, root: str | None = None) -> str | None:
    """The newest whole version of a table that was made from ``source``, or None."""
    base = _base(spark, name, root)
    for version, changes in reversed(_versions(spark, base)):
        fs, path = _fs(spark, f"{base}/v={version}/{SOURCE_FILE}")
        if not changes and fs.exists(path):
            stream = fs.open(path)
            found = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            if found == source:
                return f"{base}/v={version}"
    return None


def published(df: DataFrame, spark: SparkSession, name: str, root: str | None = None, source: str | None = None) -> DataFrame:
    """Publish ``df`` as the next version of table ``name`` and read that version back."""
    return spark.read.parquet(publish(df, spark, name, root, source))


def latest_version_path(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """The newest whole version of a table, without later changes."""
    base = _base(spark, name, root)
    versions = _versions(spark, base)
    return f"{base}/v={versions[-1][0]}" if versions else None


def read_published(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """The newest committed state of a published table, or None when absent."""
    base = _base(spark, name, root)
    versions = _versions(spark, base)
    if not versions:
        return None
    version, changes = versions[-1]
    table = spark.read.parquet(f"{base}/v={version}")
    if not changes:
        return table
    changed = spark.read.parquet(f"{base}/v={version}.{changes}")
    kept = table.join(changed.select("unique_id").distinct(), "unique_id", "left_anti").select(*table.columns)
    return kept.unionByName(changed.where(~F.col(ABSENT)).drop(ABSENT))


def embedding_text(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The optional (unique_id, search_text) side table; an empty typed frame when absent."""
    df = read_published(spark, "facility_embeddings", root)
    if df is None:
        return spark.createDataFrame([], EMBEDDING_TEXT)
    return df.select("unique_id", "search_text")


