"""Stored tables with atomic replacement, and ledgers that make multi-step jobs restartable.

A stored table lives in a folder of immutable data folders: every write goes to a fresh `v=<id>` subfolder and
becomes visible only when a one-row commit record is appended to `_commits`. The record names the data folders that
make up the table from then on: only the new one after a replace, the previous ones plus the new one after an
append, so an append writes only its own rows. Readers take the newest commit, so a job that stops halfway leaves
the previous table in place, and a rerun simply commits a newer one. Nothing is ever overwritten or deleted, which
also keeps the commit safe on object stores without atomic renames. A table has one writer at a time: two
concurrent appends would each list the folders they saw, and the later commit would leave out the other's rows.

Where stored outputs go is up to the caller; `checkpoint_root` finds the shared folder the cluster names in
`spark.checkpoint.dir`.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
        T.StructField("note", T.StringType(), True),
        T.StructField("folders", T.ArrayType(T.StringType(), False), True),
    ]
)

# Write modes of `save_stage`.
CREATE = "create"
REPLACE = "replace"
APPEND = "append"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`; raises if the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return root


def new_version_id() -> str:
    """Sortable, unique version id: nanosecond clock plus a random suffix."""
    return "{:020d}-{}".format(time.time_ns(), uuid.uuid4().hex[:8])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class StoredTable:
    """A Parquet table replaced atomically by committing immutable versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.commits_path = os.path.join(path, "_commits")

    def _version_path(self, version: str) -> str:
        return os.path.join(self.path, "v={}".format(version))

    def _latest_commit(self):
        if not path_exists(self.spark, self.commits_path):
            return None
        commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        return commits.orderBy(commits["version"].desc()).select("version", "folders").first()

    def latest_version(self) -> str | None:
        """Newest committed version id, or None before the first commit."""
        row = self._latest_commit()
        return row["version"] if row else None

    def folders(self) -> list[str]:
        """Data folders of the newest commit (a commit without a list holds its own folder only)."""
        row = self._latest_commit()
        if row is None:
            return []
        return list(row["folders"]) if row["folders"] is not None else [row["version"]]

    def exists(self) -> bool:
        return self.latest_version() is not None

    def _commit(self, df: DataFrame, keep: list[str], partition_by: tuple[str, ...], note: str | None) -> DataFrame:
        version = new_version_id()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._version_path(version))
        folders = keep + [version]
        commit = self.spark.createDataFrame([(version, dt.datetime.now(), note, folders)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self.commits_path)
        # The commit names these folders; scan them directly rather than reading the commit back.
        return self._scan(folders, df.schema)

    def write(self, df: DataFrame, partition_by: tuple[str, ...] = (), note: str | None = None) -> DataFrame:
        """Replace the table by df in one commit and return the stored table (a fresh scan, lineage cut)."""
        return self._commit(df, [], partition_by, note)

    def append(self, df: DataFrame, partition_by: tuple[str, ...] = (), note: str | None = None) -> DataFrame:
        """Add df's rows to the table in one commit, writing only those rows, and return the stored table."""
        return self._commit(df, self.folders(), partition_by, note)

    def read(self) -> DataFrame:
        """The table as of the newest commit."""
        folders = self.folders()
        if not folders:
            raise FileNotFoundError("no committed version in {}".format(self.path))
        return self._scan(folders)

    def _scan(self, folders: list[str], schema: T.StructType | None = None) -> DataFrame:
        # An empty partitioned table has no file to take a schema from, so a fresh write is read with its own.
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*[self._version_path(v) for v in folders])


def store(spark: SparkSession, root: str, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the stored table `name` under root with df and return it as stored."""
    return StoredTable(spark, os.path.join(root, name)).write(df, partition_by)


def save_stage(spark: SparkSession, df: DataFrame, path: str, mode: str = REPLACE) -> DataFrame:
    """Store a stage as the table at path and return it as stored.

    create: fail if the table already has a commit; replace: the table becomes df; append: df's rows are added.
    Each is one commit, so readers see the table before or after, never in between.
    """
    table = StoredTable(spark, path)
    if mode == CREATE:
        if table.exists():
            raise FileExistsError("stored table {} already exists".format(path))
        return table.write(df)
    if mode == REPLACE:
        return table.write(df)
    if mode == APPEND:
        return table.append(df)
    raise ValueError("mode must be create, replace or append, not {!r}".format(mode))


class PartTable:
    """A Parquet table grown by immutable parts, each under `part=<id>`; readers pick which parts count.

    Writing a part does not publish it: the caller records part ids in a ledger (itself a part table whose parts
    publish themselves) and reads only the parts the ledger names. A part written by a job that stopped before its
    ledger entry is simply never read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write_part(self, df: DataFrame, part: str, partition_by: tuple[str, ...] = ()) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(os.path.join(self.path, "part={}".format(part)))

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read_parts(self, parts: DataFrame, schema: T.StructType) -> DataFrame:
        """Rows of the parts listed in `parts` (a one-column DataFrame `part`); empty before the first part."""
        full = T.StructType(list(schema.fields) + [T.StructField("part", T.StringType())])
        if not self.exists():
            return self.spark.createDataFrame([], full).drop("part")
        data = self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        return data.join(parts.select("part").distinct(), "part", "left_semi").drop("part")

    def read_part(self, part: str, schema: T.StructType) -> DataFrame:
        """Rows of one part, whether or not a ledger names it yet."""
        return self.spark.read.schema(schema).parquet(os.path.join(self.path, "part={}".format(part)))

    def read_all(self, schema: T.StructType) -> DataFrame:
        """Every part, with its `part` column; for ledgers, whose every part is committed by being written."""
        full = T.StructType(list(schema.fields) + [T.StructField("part", T.StringType())])
        if not self.exists():
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self.path).parquet(self.path)
