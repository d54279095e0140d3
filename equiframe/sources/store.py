"""Stored tables that are replaced without deleting anything.

Each write goes to a fresh version folder (Spark's committer marks it complete with ``_SUCCESS``); a small
commit record written afterwards makes it current. Readers follow the latest commit, so a run that stops
midway leaves the previous state readable and its half-written folder unreferenced. Nothing is deleted:
older versions stay until an operator prunes them.

Two layouts share this scheme:

* :class:`TableSet` - several tables published together (one commit covers the whole set); an update can keep the
  files of earlier years;
* :class:`BucketedTable` - one table split into hash buckets, where an update rewrites only the buckets it
  touches (used by incremental and streaming jobs). Tables that share a :class:`CommitLog` change together.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equiframe import schemas
from equiframe.config import shared_dir
from equiframe.sources.csv_files import read_csv, write_csv

# Rows of ``path`` count up to the year before ``before_year``; all do if it is null.
SET_COMMIT = schemas._fields("version string, table_name string, path string, before_year int, row_count bigint, cutoff timestamp")
BUCKET_COMMIT = schemas._fields("version string, table_name string, bucket int, path string")


def new_version(label: str | int | None = None, after: str | None = None) -> str:
    """Sortable version name: UTC time, an optional label, and a unique suffix.

    It sorts behind the version ``after`` even when this machine's clock is slow.
    """
    now = dt.datetime.now(dt.timezone.utc)
    if after:
        last = dt.datetime.strptime(after.split("-")[0], "%Y%m%dT%H%M%S%f").replace(tzinfo=dt.timezone.utc)
        now = max(now, last + dt.timedelta(microseconds=1))
    stamp = now.strftime("%Y%m%dT%H%M%S%f")
    middle = f"-{label}" if label is not None else ""
    return f"{stamp}{middle}-{uuid.uuid4().hex[:8]}"


def _read_commits(spark: SparkSession, folder: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).json(f"{folder}/*/")
    except AnalysisException:
        return None


def last_version(spark: SparkSession, folder: str, schema: StructType) -> str | None:
    """Name of the latest commit in a folder."""
    commits = _read_commits(spark, folder, schema)
    return None if commits is None else commits.agg(F.max("version")).first()[0]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and its writer marked it complete."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


class IncompleteTableError(RuntimeError):
    """A published table is missing or was not fully written."""


class TableSet:
    """Tables published together under ``root``: ``root/<table>/<version>`` plus ``root/_commits/<version>``.

    Files are Parquet. With ``csv_order`` they are CSV, and each table's rows ascend by the columns named there.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, StructType] | None = None,
                 csv_order: dict[str, Sequence[str]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables or schemas.PUBLISHED
        self.csv_order = csv_order

    def _write(self, name: str, frame: DataFrame, path: str, parts: Sequence[str]) -> None:
        rows = schemas.conform(frame, self.tables[name])
        if self.csv_order is not None:
            write_csv(rows, path, self.csv_order[name])
        else:
            rows.write.mode("errorifexists").partitionBy(*parts).parquet(path)

    def _read(self, name: str, path: str, before_year: int | None = None) -> DataFrame:
        schema = self.tables[name]
        if self.csv_order is not None:
            rows = read_csv(self.spark, path, schema)
        else:
            rows = schemas.conform(self.spark.read.schema(schema).parquet(path), schema)
        return rows if before_year is None else rows.where(F.col("year") < before_year)

    def _kept(self, name: str, first_year: int | None) -> list[tuple]:
        """(path, before_year, row_count) of the stored files that still count when all years from ``first_year`` on are replaced."""
        entries = [r for r in self.latest() or [] if r["table_name"] == name]
        if first_year is None:
            return [(r["path"], r["before_year"], r["row_count"]) for r in entries]
        limits = [(r["path"], min(first_year, r["before_year"] or first_year)) for r in entries]
        kept = [(path, before, self._read(name, path, before).count()) for path, before in limits]
        return [entry for entry in kept if entry[2]]

    def publish(self, frames: dict[str, DataFrame], cutoff: dt.datetime | None = None,
                partition_by: dict[str, Sequence[str]] | None = None, first_years: dict[str, int | None] | None = None) -> DataFrame:
        """Write every table to a new version folder, then commit the set. Returns (table_name, row_count).

        For tables named in ``first_years``, only rows from that year on are written, and the stored files go on serving earlier
        years; None there keeps the table as it is.
        """
        version = new_version(after=last_version(self.spark, f"{self.root}/_commits", SET_COMMIT))
        first_years = first_years or {}
        rows = []
        for name in self.tables:
            frame = frames[name]
            if name in first_years:
                first = first_years[name]
                rows += [(version, name, *entry, cutoff) for entry in self._kept(name, first)]
                if first is None:
                    continue
                # Rows without a year are always written anew.
                frame = frame.where(F.coalesce(F.col("year") >= first, F.lit(True)))
            path = f"{self.root}/{name}/{version}"
            self._write(name, frame, path, (partition_by or {}).get(name, ()))
            rows.append((version, name, path, None, self._read(name, path).count(), cutoff))
        commit = self.spark.createDataFrame(rows, SET_COMMIT)
        # Whole microseconds: a shortened cutoff would make the next refresh start over.
        (commit.coalesce(1).write.mode("errorifexists").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .json(f"{self.root}/_commits/{version}"))
        return self.counts()

    def latest(self) -> list | None:
        """Rows of the latest commit whose tables are all complete, or None."""
        commits = _read_commits(self.spark, f"{self.root}/_commits", SET_COMMIT)
        if commits is None:
            return None
        last = commits.agg(F.max("version").alias("v")).collect()[0]["v"]
        if last is None:
            return None
        rows = commits.where(F.col("version") == last).collect()
        named = {r["table_name"] for r in rows}
        if named != set(self.tables) or not all(is_complete(self.spark, r["path"]) for r in rows):
            return None
        return rows

    def complete(self) -> bool:
        return self.latest() is not None

    def cutoff(self):
        rows = self.latest()
        return rows[0]["cutoff"] if rows else None

    def load(self) -> dict[str, DataFrame]:
        """The latest complete set, read with the declared schemas; an error if any table is missing."""
        rows = self.latest()
        if rows is None:
            raise IncompleteTableError(f"no complete published table set under {self.root}")
        found: dict[str, DataFrame] = {}
        for r in rows:
            name, part = r["table_name"], self._read(r["table_name"], r["path"], r["before_year"])
            found[name] = found[name].unionByName(part) if name in found else part
        return found

    def counts(self) -> DataFrame:
        """(table_name, row_count) of the latest complete set, counted from the stored files."""
        frames = self.load()
        parts = [frames[name].agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(name).alias("table_name"), "row_count") for name in self.tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return schemas.conform(out, schemas.ROW_COUNTS)


def replace_table(spark: SparkSession, name: str, frame: DataFrame, schema: StructType,
                  root: str | None = None) -> DataFrame:
    """Store ``frame`` as the current version of table ``name`` and return the stored rows.

    ``root`` is the folder that holds the table; by default one below the shared folder.
    """
    table = TableSet(spark, root or f"{shared_dir(spark)}/tables/{name}", {name: schema})
    table.publish({name: frame})
    return table.load()[name]


def bucket_of(cols: Sequence, buckets: int):
    """Stable hash bucket of the given columns or expressions (nulls hash like any value)."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(*exprs), F.lit(buckets)).cast("int")


class CommitLog:
    """Which folder holds each bucket of each table, for tables that change together.

    Replaced buckets are pending until :meth:`commit` writes one small record for all of them. This object reads them at once;
    others go on seeing the last commit. If a job stops before it commits, nothing has changed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.pending: dict[tuple[str, int], str] = {}
        self._held: dict[tuple[str, int], str] | None = None

    def _committed(self) -> dict[tuple[str, int], str]:
        """Folder of each (table, bucket) by its latest commit."""
        commits = _read_commits(self.spark, self.folder, BUCKET_COMMIT)
        if commits is None:
            return {}
        latest = commits.groupBy("table_name", "bucket").agg(F.max_by("path", "version").alias("path"))
        return {(row["table_name"], row["bucket"]): row["path"] for row in latest.collect()}

    def current(self, table: str) -> dict[int, str]:
        found = {**(self._committed() if self._held is None else self._held), **self.pending}
        return {bucket: path for (name, bucket), path in found.items() if name == table}

    @contextmanager
    def held(self) -> Iterator[None]:
        """Reads made inside start from the same commits, which are read once."""
        self._held = self._committed()
        try:
            yield
        finally:
            self._held = None

    def rollback(self) -> None:
        """Forget what an earlier, unfinished change has replaced."""
        self.pending = {}

    def commit(self, label: str | int | None = None) -> None:
        if not self.pending:
            return
        version = new_version(label, last_version(self.spark, self.folder, BUCKET_COMMIT))
        entries = [(version, table, bucket, path) for (table, bucket), path in self.pending.items()]
        (self.spark.createDataFrame(entries, BUCKET_COMMIT).coalesce(1)
         .write.mode("errorifexists").json(f"{self.folder}/{version}"))
        self.pending = {}


class BucketedTable:
    """One table in hash buckets under ``root``; an update replaces only the buckets it names.

    ``key`` lists the columns (or a function returning expressions) whose hash picks the bucket. If ``buckets`` is None, the key is
    one whole number, such as a year, and each value has its own bucket. With a ``log`` of several tables, updates count once that
    log is committed; otherwise each update is committed by itself.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key, buckets: int | None = 16, log: CommitLog | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = self.root.rsplit("/", 1)[-1]
        self.schema = schema
        self.key = key
        self.buckets = buckets
        self.own_log = log is None
        self.log = log or CommitLog(spark, f"{self.root}/_commits")

    def bucket(self):
        cols = self.key() if callable(self.key) else list(self.key)
        return F.coalesce(cols[0], F.lit(0)).cast("int") if self.buckets is None else bucket_of(cols, self.buckets)

    def stored(self) -> list[int]:
        """The buckets written so far."""
        return sorted(self.log.current(self.name))

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", self.bucket())

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        current = self.log.current(self.name)
        wanted = sorted(set(buckets) & set(current)) if buckets is not None else sorted(current)
        paths = [current[b] for b in wanted if current[b]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return schemas.conform(self.spark.read.schema(self.schema).parquet(*paths), self.schema)

    def replace(self, rows: DataFrame, touched: Iterable[int], label: str | int | None = None) -> None:
        """Make ``rows`` (already holding a ``bucket`` column) the whole content of the ``touched`` buckets."""
        touched = sorted(set(touched))
        if not touched:
            return
        folder = f"{self.root}/data/{new_version(label)}"
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        (rows.where(F.col("bucket").isin(touched)).select(*columns, "bucket")
         .write.mode("errorifexists").partitionBy("bucket").parquet(folder))
        # The written folders tell which buckets have rows; no row is read or computed again.
        files = self.spark.read.schema(self.schema).parquet(folder).inputFiles()
        present = {int(file.rsplit("/bucket=", 1)[1].split("/")[0]) for file in files if "/bucket=" in file}
        self.log.pending.update({(self.name, b): f"{folder}/bucket={b}" if b in present else "" for b in touched})
        if self.own_log:
            self.log.commit(label)
