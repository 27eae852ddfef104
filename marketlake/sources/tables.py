"""Reading the landed feed tables and writing/reading warehouse tables.

Feed tables live in one folder as ``<name>.parquet`` (a file or a folder of
Parquet parts). They are read with their declared schemas, so only the columns a
plan needs are scanned and filters on ``load_date`` reach the Parquet reader.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas

#: Whether Spark removes shuffle files when the query that wrote them ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Stored tables are written whole for every version; zstd makes them over a quarter smaller than Spark's default.
COMPRESSION = "zstd"


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read feed table ``name`` (listing_feed, market_feed, bar_feed, news_feed or
    feed_payloads) from ``folder`` with its declared schema."""
    return spark.read.schema(schemas.FEED_SCHEMAS[name]).parquet(feed_path(folder, name))


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables or cut lineage put their output under it, never on a
    machine-local disk. On a cluster the setting is required. Only a local-mode
    session (one machine, as in tests) without the setting gets a private folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
            )
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``base`` (default: the shared
    checkpoint folder). A fresh name means a run never overwrites a path that one
    of its own plans is still reading."""
    root = base.rstrip("/") if base else scratch_root(spark) + "/marketlake"
    return f"{root}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once, write it as Parquet in a fresh folder under the shared
    checkpoint folder and return the table read back.

    Used for small results (dimensions) that many later plans read: the write cuts
    the lineage, a lost executor never forces a recomputation of the upstream
    plan, and one job computes the rows (a reliable RDD checkpoint would compute
    them twice). What was shuffled for the table is removed from the executors' disks
    once it is written.
    """
    spark = df.sparkSession
    path = new_output_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


# -- dated versions of a table ------------------------------------------------
# A stored table is a folder of versions ``<root>/<version_col>=<value>/<run>/``. Every
# write gets a folder of its own, and only when all its files are there is a row
# (version, path, written) added to the small table ``<root>.versions``. Readers go by
# that record alone: a write that was stopped leaves a folder that nothing names, and
# finding the newest version never opens the versions themselves.

VERSION_RECORD = "version string, path string, written long"


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    return _records(spark, f"{root.rstrip('/')}.versions", VERSION_RECORD)


def _records(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def previous_version(spark: SparkSession, root: str, version_col: str, before: object = None) -> str | None:
    """The greatest recorded version below ``before`` (any, when None), or None when the
    table has none. Versions are whole numbers or dates."""
    versions = _versions(spark, root)
    if versions is None:
        return None
    number = F.col("version").try_cast("long")
    if isinstance(before, int):
        versions = versions.where(number < before)
    elif before is not None:
        versions = versions.where(F.col("version") < str(before))
    return versions.agg(F.max_by("version", F.struct(number, "version"))).first()[0]


def read_version(spark: SparkSession, root: str, version_col: str, value: object) -> DataFrame:
    """The last recorded write of version ``value``."""
    versions = _versions(spark, root)
    path = versions and versions.where(F.col("version") == str(value)).agg(F.max_by("path", "written")).first()[0]
    if not path:
        raise LookupError(f"{root} has no version {value}")
    return spark.read.parquet(path)


def write_version(df: DataFrame, root: str, version_col: str, value: object) -> DataFrame:
    """Write ``df`` as version ``value`` of the table at ``root``, in place of an earlier
    write of that version, and return it read back."""
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{version_col}={value}/{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    record = spark.range(1).select(
        F.lit(str(value)).alias("version"), F.lit(path).alias("path"), F.lit(time.time_ns()).alias("written")
    )
    record.write.mode("append").parquet(f"{root.rstrip('/')}.versions")
    return spark.read.schema(df.schema).parquet(path)


# -- tables in parts ------------------------------------------------------------
# A table that many small merges change is cut into numbered parts by an expression over
# its keys. A merge writes only the parts that its keys fall in, all into one new folder,
# and then adds a row for each to ``<root>.parts``; the newest row of a part counts.

PART_RECORD = "part long, version long, path string, written long"


def read_parts(
    spark: SparkSession, root: str, schema: T.StructType, before: int | None = None, parts: list[int] | None = None
) -> DataFrame:
    """The newest rows of ``parts`` (all, when None), as they were below version ``before``."""
    records = _records(spark, f"{root.rstrip('/')}.parts", PART_RECORD)
    paths = []
    if records is not None:
        if before is not None:
            records = records.where(F.col("version") < before)
        if parts is not None:
            records = records.where(F.col("part").isin(parts))
        newest = records.groupBy("part").agg(F.max_by("path", F.struct("version", "written")).alias("path"))
        paths = [r["path"] for r in newest.collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_parts(df: DataFrame, root: str, part: Column, parts: list[int], version: int) -> None:
    """Write ``df``, all rows of ``parts``, as their state at ``version``. Each of them must
    have a row."""
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{version}-{uuid.uuid4().hex[:12]}"
    rows = df.withColumn("part", part).hint("rebalance", "part")
    rows.write.mode("errorifexists").partitionBy("part").parquet(path, compression=COMPRESSION)
    now = time.time_ns()
    records = spark.createDataFrame([(p, version, f"{path}/part={p}", now) for p in parts], PART_RECORD)
    records.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}.parts")
