"""Storing tables so a failed write never replaces the readable version.

A table is a folder of versions ``v=<time>-<id>``.  Each write goes to a new
version folder; once Spark has committed the write job, one file naming the
version is appended to the table's ``commits`` log.  A version missing from
the log is incomplete and ignored, so a failed write leaves the table as it
was.

* Whole-table writes: readers take the newest committed version.
* Partitioned writes (by run date, entity, micro-batch ...): the log names
  each partition that a version replaces, also those left without rows.
  Readers take every partition from the newest version that names it and open
  only those folders.  Writing some dates again replaces exactly those dates,
  atomically; other dates are untouched.

Nothing is ever deleted: older versions stay as history, to be expired by the
storage's own retention rules.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "v"
COMMITS = "commits"
LOG_SCHEMA = "version string, part string, has_rows boolean"


def _new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{VERSION}={stamp}-{uuid.uuid4().hex[:8]}"


def _missing(exc: Exception) -> bool:
    """Whether Spark failed because a path holds no files yet."""
    return any(t in str(exc) for t in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA"))


def _committed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The commit log: version, replaced partition (NULL for whole tables), has_rows."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(table_dir, COMMITS))
    except AnalysisException as exc:
        if _missing(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def _written_partitions(spark: SparkSession, path: str, partition_by: list[str]) -> DataFrame:
    """``part`` (``<col>=<value>/...``) of each partition folder of a version,
    from the file listing; file contents are not read."""
    pattern = "/".join(f"{c}=[^/]*" for c in partition_by)
    try:
        files = spark.read.format("binaryFile").load(os.path.join(path, *[f"{c}=*" for c in partition_by])).select("path")
    except AnalysisException as exc:
        if not _missing(exc):
            raise
        files = spark.createDataFrame([], "path string")
    return files.select(F.regexp_extract("path", f"/({pattern})/[^/]+$", 1).alias("part")).distinct()


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet", replaced: DataFrame | None = None) -> str:
    """Write ``df`` as a new version of the table; returns the version folder.

    ``replaced`` holds values of the partition columns: these partitions are
    replaced even where ``df`` has no rows for them.
    """
    spark = df.sparkSession
    version = _new_version()
    path = os.path.join(table_dir, version)
    if partition_by:
        df.write.mode("errorifexists").format(fmt).partitionBy(*partition_by).save(path)
        log = _written_partitions(spark, path, partition_by).withColumn("has_rows", F.lit(True))
        if replaced is not None:
            name = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in partition_by])
            log = log.unionByName(replaced.select(name.alias("part"), F.lit(False).alias("has_rows")))
        log = log.groupBy("part").agg(F.max("has_rows").alias("has_rows"))
        log = log.select(F.lit(version).alias("version"), "part", "has_rows")
    else:
        df.write.mode("errorifexists").format(fmt).save(path)
        log = spark.createDataFrame([(version, None, True)], LOG_SCHEMA)
    # One file, so a version's partitions appear together.
    log.coalesce(1).write.mode("append").parquet(os.path.join(table_dir, COMMITS))
    return path


def write_versions(df: DataFrame, table_dir: str, step: str, steps: DataFrame) -> None:
    """Write a whole-table version for each row of ``steps`` (``step``, ``has_rows``), later steps being newer.

    ``df`` has the rows of all steps; one job writes them and one commit makes
    them readable.  A version without rows has a folder only if it is the newest.
    """
    spark = df.sparkSession
    first = _new_version()
    name = F.concat(F.lit(f"{first}-"), F.lpad(F.col(step).cast("string"), 9, "0"))
    log = steps.select(name.alias("version"), F.lit(None).cast("string").alias("part"), "has_rows")
    newest = log.orderBy(F.desc("version")).first()
    if newest is None:
        return
    rows = df.join(F.broadcast(steps.where("has_rows").select(step)), step, "left_semi")
    rows.withColumn(VERSION, F.substring(name, len(VERSION) + 2, 1000)).drop(step).hint("rebalance", F.col(VERSION)).write \
        .mode("append").partitionBy(VERSION).parquet(table_dir)
    if not newest.has_rows:
        spark.createDataFrame([], df.drop(step).schema).write.parquet(os.path.join(table_dir, newest.version))
    log.coalesce(1).write.mode("append").parquet(os.path.join(table_dir, COMMITS))


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest committed version, or None if there is none."""
    row = _committed(spark, table_dir).agg(F.max("version")).collect()[0][0]
    return os.path.join(table_dir, row) if row else None


def read_current(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    """The table's newest committed version."""
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version of table {table_dir}")
    return spark.read.format(fmt).load(path)


def stored_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The table's newest committed version, or None before the first."""
    path = current_version(spark, table_dir)
    return spark.read.parquet(path) if path else None


def store_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Replace the table with ``df`` atomically and return the stored rows."""
    path = write_version(df, table_dir)
    return df.sparkSession.read.parquet(path)


def current_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders holding the table's current partitions: one path per partition
    with rows, as many as Spark itself lists to plan the scan."""
    newest = _committed(spark, table_dir).groupBy("part").agg(
        F.max("version").alias("version"), F.max_by("has_rows", "version").alias("has_rows"))
    return [os.path.join(table_dir, r.version, r.part) for r in newest.where("has_rows").collect()]


def emptied_partitions(spark: SparkSession, table_dir: str) -> set[str]:
    """Partitions (``<col>=<value>/...``) that a version has replaced with nothing, or whose rows it has merged elsewhere."""
    newest = _committed(spark, table_dir).where("part is not null").groupBy("part").agg(
        F.max_by("has_rows", "version").alias("has_rows"))
    return {r.part for r in newest.where("not has_rows").collect()}


def merge_partitions(spark: SparkSession, table_dir: str, schema, column: str, merged, rows_per_file: int) -> int:
    """Put the rows of all current partitions into the one where ``column`` is ``merged``; returns their number.

    The partitions that held them are replaced with nothing in the same commit,
    so readers see either the old files or the merged ones.  These hold about
    ``rows_per_file`` rows each.
    """
    current = read_partitions(spark, table_dir, schema)
    rows = current.count()
    if rows:
        write_version(current.withColumn(column, F.lit(merged).cast(current.schema[column].dataType)).repartition(
            -(-rows // rows_per_file)), table_dir, [column], replaced=current.select(column).distinct())
    return rows


def read_partitions(spark: SparkSession, table_dir: str, schema, fmt: str = "parquet") -> DataFrame:
    """The table as the newest committed version of each partition.

    ``schema`` includes the partition columns.  Replaced versions aren't opened.
    """
    folders = current_folders(spark, table_dir)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).option("basePath", table_dir).schema(schema).load(folders).drop(VERSION)
