"""Reading the corpus tables, and storing intermediate results on shared storage."""

from __future__ import annotations

import os

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import cartlake
from cartlake.session import configure, work_dir

ARROW_ROWS = 1000
"""Rows per Arrow batch sent to Python: texts may be long, and a worker holds a batch at a time."""


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the text jobs.

    Functions that run in tasks are sent with the tasks, so executors need no
    copy of this package.
    """
    cloudpickle.register_pickle_by_value(cartlake)
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    return spark


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later stages start from the stored files, so a lost executor repeats none
    of the work before them, and several readers see the same rows.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
